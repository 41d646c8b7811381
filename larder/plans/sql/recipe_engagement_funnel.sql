-- Views, saves, box adds and view-then-add sessions per recipe id.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev),
c as (select recipe_id, count(*) filter (where event_type = 'view_recipe') as views,
             count(*) filter (where event_type = 'save_recipe') as saves,
             count(*) filter (where event_type = 'add_to_box') as box_adds
      from dd where recipe_id is not null group by recipe_id),
s as (select recipe_id, session_id,
             min(case when event_type = 'view_recipe' then event_timestamp end) as fv,
             max(case when event_type = 'add_to_box' then event_timestamp end) as la
      from dd where recipe_id is not null and session_id is not null group by recipe_id, session_id),
k as (select recipe_id, count(*) as n from s where fv < la group by recipe_id)
select c.recipe_id, c.views, c.saves, c.box_adds, coalesce(k.n, 0) as view_then_add_sessions
from c left join k on k.recipe_id = c.recipe_id
