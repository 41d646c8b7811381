-- Recipe views per date and cleaned recipe tag.
with ev as (
    select event_id, session_id, user_id, event_timestamp, cast(event_timestamp as date) as event_date,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.event') end, '*') as event_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.page') end, '*') as page_type,
           trim(case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end, '*') as recipe_id
    from website_activity
), dd as (select distinct * from ev),
rt as (select distinct cast(recipe_id as varchar) as recipe_id, lower(trim(replace(raw, '"', ''), ' ')) as tag
       from (select recipe_id, unnest(tag_list) as raw from recipe) t)
select d.event_date, rt.tag, count(*) as views
from dd d join rt on rt.recipe_id = d.recipe_id
where d.event_type = 'view_recipe' and rt.tag is not null
group by d.event_date, rt.tag
