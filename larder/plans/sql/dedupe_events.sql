-- One row per event id.
select distinct event_id, session_id, user_id, event_timestamp, event_details from website_activity
