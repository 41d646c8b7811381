-- Distinct sessions and users and rows per date.
select cast(event_timestamp as date) as event_date, count(distinct session_id) as sessions,
       count(distinct user_id) as users, count(*) as events
from website_activity group by 1
