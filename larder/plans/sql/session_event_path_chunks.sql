-- Each session's event types in time order, in numbered chunks of 100.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev)
, r as (
    select session_id, event_timestamp, event_type,
           row_number() over (partition by session_id order by event_timestamp, event_id) as pos
    from dd where session_id is not null
)
select session_id, cast((pos - 1) // 100 as integer) as chunk, min(event_timestamp) as chunk_start_at,
       count(*) as events, list(event_type order by pos) as path
from r group by session_id, (pos - 1) // 100
