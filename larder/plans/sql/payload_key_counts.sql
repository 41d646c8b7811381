-- Per top-level payload key: rows holding it, JSON nulls, nested objects or arrays.
with obj as (
    select event_details from website_activity
    where json_valid(event_details) and json_type(event_details) = 'OBJECT'
), k as (
    select event_details, unnest(json_keys(event_details)) as key from obj
), t as (
    select key, json_type(event_details, '$."' || key || '"') as kind from k
)
select key, count(*) as events, count(*) filter (where kind = 'NULL') as null_values,
       count(*) filter (where kind in ('OBJECT', 'ARRAY')) as object_values
from t group by key
