-- Daily session report: dates with both a session start and a recipe event.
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
), top as (
    select event_date, recipe_id, total_views from (
        select event_date, recipe_id, count(*) as total_views,
               row_number() over (partition by event_date order by count(*) desc, recipe_id) as r
        from ev where recipe_id is not null group by event_date, recipe_id) t
    where r = 1
),
s as (select session_id, cast(first_event_at as date) as session_date, date_diff('second', date_trunc('second', first_event_at), date_trunc('second', last_event_at)) as len, cast(round(searches / nullif(recipe_views, 0)) as bigint) as ratio from sess),
daily as (select session_date, count(session_id) as total_unique_sessions,
                 cast(round(avg(len)) as bigint) as avg_session_length_in_sec,
                 cast(round(avg(ratio)) as bigint) as avg_searches_per_recipe_view
          from s group by session_date)
select d.session_date, d.total_unique_sessions, d.avg_session_length_in_sec, d.avg_searches_per_recipe_view,
       t.recipe_id as most_viewed_recipe_id
from daily d  join top t on t.event_date = d.session_date
order by d.session_date
