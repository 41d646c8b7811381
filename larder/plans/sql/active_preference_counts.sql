-- Active survey answers per customer.
select customer_id, count(*) as food_pref_count from customer_survey where is_active group by customer_id
