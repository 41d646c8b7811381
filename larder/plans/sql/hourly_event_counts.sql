-- Traffic per clock hour.
select date_trunc('hour', event_timestamp) as hour_start, count(*) as events, count(distinct event_id) as distinct_events,
       count(distinct session_id) as sessions, count(distinct user_id) as users
from website_activity group by 1
