-- Events, recipe views and sessions per date and recipe id.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
)
select event_date, recipe_id, count(*) as events, count(*) filter (where event_type = 'view_recipe') as recipe_views,
       count(distinct session_id) as sessions
from ev where recipe_id is not null group by event_date, recipe_id
