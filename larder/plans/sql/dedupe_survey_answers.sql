-- Distinct survey answers with how many copies each has.
select customer_id, tag_id, is_active, count(*) as copies from customer_survey group by all
