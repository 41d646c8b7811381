-- Addresses with city and state trimmed and upper-cased.
select address_id, customer_id, upper(trim(customer_city, ' ')) as customer_city,
       upper(trim(customer_state, ' ')) as customer_state
from customer_address
