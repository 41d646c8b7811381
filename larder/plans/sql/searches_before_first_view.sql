-- Per session with a recipe view: searches before the first view.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev),
fv as (select session_id, min(event_timestamp) as first_view_at from dd
       where session_id is not null and event_type = 'view_recipe' group by session_id)
select fv.session_id, fv.first_view_at,
       (select count(*) from dd where dd.session_id = fv.session_id and dd.event_type = 'search'
                                  and dd.event_timestamp < fv.first_view_at) as searches_before
from fv
