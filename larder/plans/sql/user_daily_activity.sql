-- Per signed-in user and date, over deduplicated events.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev)
select user_id, event_date, count(*) as events, count(distinct session_id) as sessions,
       count(*) filter (where event_type = 'view_recipe') as recipe_views,
       count(*) filter (where event_type = 'search') as searches
from dd where user_id is not null group by user_id, event_date
