-- Recipes carrying and customers wanting each tag of the tag table.
with tags as (select tag_id, lower(trim(tag_property, ' ')) as tag from recipe_tags),
act as (select s.customer_id, t.tag from customer_survey s left join tags t on t.tag_id = s.tag_id where s.is_active), rt as (select recipe_id, recipe_name, lower(trim(replace(raw, '"', ''), ' ')) as recipe_tag
           from (select recipe_id, recipe_name, unnest(tag_list) as raw from recipe) t),
names as (select distinct tag from tags where tag is not null),
carried as (select recipe_tag as tag, count(distinct recipe_id) as recipes from rt group by 1),
wanted as (select tag, count(distinct customer_id) as active_customers from act group by 1)
select n.tag, coalesce(c.recipes, 0) as recipes, coalesce(w.active_customers, 0) as active_customers
from names n left join carried c on c.tag = n.tag left join wanted w on w.tag = n.tag
