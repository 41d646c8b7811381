-- Sessions whose events span more than one date.
select session_id, cast(min(event_timestamp) as date) as first_date, cast(max(event_timestamp) as date) as last_date,
       cast(date_diff('day', cast(min(event_timestamp) as date), cast(max(event_timestamp) as date)) as integer) as days,
       count(*) as events
from website_activity
where session_id is not null
group by session_id
having cast(min(event_timestamp) as date) <> cast(max(event_timestamp) as date)
