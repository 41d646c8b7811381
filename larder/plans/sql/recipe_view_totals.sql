-- Views, sessions and name per viewed recipe id.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev),
v as (select recipe_id, count(*) as views, count(distinct session_id) as sessions
      from dd where event_type = 'view_recipe' and recipe_id is not null group by recipe_id)
select v.recipe_id, v.views, v.sessions, r.recipe_name
from v left join recipe r on cast(r.recipe_id as varchar) = v.recipe_id
