-- Suggested recipe for each filled preference slot of each customer.
with tags as (select tag_id, lower(trim(tag_property, ' ')) as tag from recipe_tags),
act as (select s.customer_id, t.tag from customer_survey s left join tags t on t.tag_id = s.tag_id where s.is_active), rt as (select recipe_id, recipe_name, lower(trim(replace(raw, '"', ''), ' ')) as recipe_tag
           from (select recipe_id, recipe_name, unnest(tag_list) as raw from recipe) t),
ranked as (select customer_id, tag, row_number() over (partition by customer_id order by tag asc nulls last) as r from act),
sugg as (select recipe_tag, min(recipe_name) as suggested_recipe from rt where recipe_tag is not null group by 1)
select r.customer_id, cast(r.r as integer) as slot, r.tag as preference, s.suggested_recipe
from ranked r left join sugg s on s.recipe_tag = r.tag
where r.r <= 3 and r.tag is not null
