-- Active answers and distinct customers per normalised tag.
with tags as (select tag_id, lower(trim(tag_property, ' ')) as tag from recipe_tags),
act as (select s.customer_id, t.tag from customer_survey s left join tags t on t.tag_id = s.tag_id where s.is_active)
select tag, count(*) as answers, count(distinct customer_id) as customers from act group by tag
