-- Customers none of whose addresses can be placed, and why.
with gaz as (
    select city_name, state_abbr, city_id, state_name, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, upper(trim(state_name, ' ')) as state_name, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' '))
                                    order by city_id) as r
          from us_cities) t
    where r = 1
), per as (
    select a.customer_id, count(*) as addresses,
           count(*) filter (where g.city_name is not null) as placed,
           count(*) filter (where a.customer_city is not null and a.customer_state is not null) as complete
    from customer_address a
    left join gaz g on upper(trim(a.customer_city, ' ')) = g.city_name
                   and upper(trim(a.customer_state, ' ')) = g.state_abbr
    group by a.customer_id
)
select c.customer_id, coalesce(p.addresses, 0) as addresses,
       case when coalesce(p.addresses, 0) = 0 then 'no_address'
            when p.complete = 0 then 'missing_value'
            else 'unknown_place' end as reason
from customer_data c
left join per p on p.customer_id = c.customer_id
where coalesce(p.placed, 0) = 0
