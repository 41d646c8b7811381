-- Most named recipe id per event date.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), top as (
    select event_date, recipe_id, total_views from (
        select event_date, recipe_id, count(*) as total_views,
               row_number() over (partition by event_date order by count(*) desc, recipe_id) as r
        from ev where recipe_id is not null group by event_date, recipe_id) t
    where r = 1
)
select event_date, recipe_id, total_views from top
