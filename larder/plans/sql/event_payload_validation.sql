-- Events whose payload is missing, not valid JSON, or not a JSON object.
select event_id, session_id, event_timestamp, event_details,
       case when event_details is null then 'null_payload'
            when not json_valid(event_details) then 'invalid_json'
            else 'not_object' end as reason
from website_activity
where event_details is null or not json_valid(event_details) or json_type(event_details) <> 'OBJECT'
