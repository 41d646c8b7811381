-- Distinct payload texts.
select distinct event_details from website_activity
