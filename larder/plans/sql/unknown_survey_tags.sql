-- Survey tag ids missing from the tag table.
select s.tag_id, count(*) as answers, count(*) filter (where s.is_active) as active_answers,
       count(distinct s.customer_id) as customers
from customer_survey s
where s.tag_id not in (select tag_id from recipe_tags)
group by s.tag_id
