-- Website activity of every customer over deduplicated events.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev),
u as (select user_id, count(distinct session_id) as sessions, count(*) as events,
             count(*) filter (where event_type = 'view_recipe') as recipe_views,
             count(*) filter (where event_type = 'search') as searches,
             min(event_timestamp) as first_seen_at, max(event_timestamp) as last_seen_at
      from dd where user_id is not null group by user_id)
select c.customer_id, c.email, coalesce(u.sessions, 0) as sessions, coalesce(u.events, 0) as events,
       coalesce(u.recipe_views, 0) as recipe_views, coalesce(u.searches, 0) as searches,
       u.first_seen_at, u.last_seen_at
from customer_data c left join u on u.user_id = c.customer_id
