-- Per session: searches, recipe views and their rounded ratio.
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
           count(*) as event_count
    from ev group by session_id
)
select session_id, searches, recipe_views, cast(round(searches / nullif(recipe_views, 0)) as bigint) as searches_per_recipe_view from sess
