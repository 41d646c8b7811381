-- Every supplier with its normalised city key and location.
with gaz as (
    select city_name, state_abbr, city_id, state_name, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, upper(trim(state_name, ' ')) as state_name, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' '))
                                    order by city_id) as r
          from us_cities) t
    where r = 1
)
select s.supplier_id, s.supplier_name, upper(trim(s.supplier_city, ' ')) as city_name,
       upper(trim(s.supplier_state, ' ')) as state_abbr, g.geo_location
from supplier_info s
left join gaz g on upper(trim(s.supplier_city, ' ')) = g.city_name and upper(trim(s.supplier_state, ' ')) = g.state_abbr
