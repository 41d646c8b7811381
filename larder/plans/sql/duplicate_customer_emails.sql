-- Email addresses shared by several customers, ignoring case and outer spaces.
select lower(trim(email, ' ')) as email_key, count(*) as customers, list(customer_id order by customer_id) as customer_ids
from customer_data
where email is not null
group by 1
having count(*) >= 2
