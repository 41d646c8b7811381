-- One row per top-level key of every payload that is a JSON object.
with obj as (
    select event_id, event_details from website_activity
    where json_valid(event_details) and json_type(event_details) = 'OBJECT'
), k as (
    select event_id, event_details, unnest(json_keys(event_details)) as key from obj
)
select event_id, key, json_extract_string(event_details, '$."' || key || '"') as value from k
