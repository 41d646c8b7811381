-- Daily session figures split into signed-in and anonymous sessions.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), sess as (
    select session_id, min(event_timestamp) as first_event_at, max(event_timestamp) as last_event_at,
           count(*) filter (where event_type = 'search') as searches,
           count(*) filter (where event_type = 'view_recipe') as recipe_views,
           bool_or(user_id is not null) as signed_in
    from ev group by session_id
), s as (
    select session_id, cast(first_event_at as date) as session_date,
           case when signed_in then 'signed_in' else 'anonymous' end as channel,
           date_diff('second', date_trunc('second', first_event_at), date_trunc('second', last_event_at)) as len,
           cast(round(searches / nullif(recipe_views, 0)) as bigint) as ratio
    from sess
)
select session_date, channel, count(session_id) as sessions,
       cast(round(avg(len)) as bigint) as avg_session_length_in_sec,
       cast(round(avg(ratio)) as bigint) as avg_searches_per_recipe_view
from s group by session_date, channel
