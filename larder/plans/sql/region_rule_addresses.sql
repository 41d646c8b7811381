-- Addresses matching the regional town rules on their own text.
select * from (
  select address_id, customer_id, customer_city, customer_state,
       case
         when customer_state = 'KY' and lower(trim(customer_city, ' ')) like '%concord%' then 'concord'
         when customer_state = 'KY' and lower(trim(customer_city, ' ')) like '%georgetown%' then 'georgetown'
         when customer_state = 'KY' and lower(trim(customer_city, ' ')) like '%ashland%' then 'ashland'
         when customer_state = 'CA' and lower(trim(customer_city, ' ')) like '%oakland%' then 'oakland'
         when customer_state = 'CA' and lower(trim(customer_city, ' ')) like '%pleasant hill%' then 'pleasant hill'
         when customer_state = 'TX' and lower(trim(customer_city, ' ')) like '%arlington%' then 'arlington'
         when customer_state = 'TX' and lower(trim(customer_city, ' ')) like '%brownsville%' then 'brownsville'
       end as matched_town
  from customer_address) t
where matched_town is not null
