-- Recipes with at least 0.15% of all recipe views, with their exact view counts.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), v as (
    select recipe_id, count(*) as est_views from ev
    where event_type = 'view_recipe' and recipe_id is not null group by recipe_id
)
select recipe_id, est_views from v
where est_views >= (select sum(est_views) from v) * 0.0015
