-- Customer addresses placed through the gazetteer.
with gaz as (
    select city_name, state_abbr, city_id, state_name, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, upper(trim(state_name, ' ')) as state_name, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' '))
                                    order by city_id) as r
          from us_cities) t
    where r = 1
)
select a.address_id, a.customer_id, c.first_name, c.last_name, c.email,
       g.city_name, g.state_abbr, g.geo_location
from customer_address a
join customer_data c on c.customer_id = a.customer_id
join gaz g on upper(trim(a.customer_city, ' ')) = g.city_name and upper(trim(a.customer_state, ' ')) = g.state_abbr
