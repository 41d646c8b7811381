-- First three active preferences of each customer in code-point order.
with tags as (select tag_id, lower(trim(tag_property, ' ')) as tag from recipe_tags),
act as (select s.customer_id, t.tag from customer_survey s left join tags t on t.tag_id = s.tag_id where s.is_active),
ranked as (select customer_id, tag, row_number() over (partition by customer_id order by tag asc nulls last) as r from act),
prefs as (select customer_id,
                 max(case when r = 1 then tag end) as preference_1,
                 max(case when r = 2 then tag end) as preference_2,
                 max(case when r = 3 then tag end) as preference_3
          from ranked where r <= 3 group by customer_id)
select customer_id, preference_1, preference_2, preference_3 from prefs
