-- Whole miles from every placed address to Chicago, IL and Gary, IN.
with gaz as (
    select city_name, state_abbr, city_id, state_name, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, upper(trim(state_name, ' ')) as state_name, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' '))
                                    order by city_id) as r
          from us_cities) t
    where r = 1
),
chicago as (select arg_min(geo_location, city_id) as loc from us_cities where city_name = 'CHICAGO' and state_abbr = 'IL'),
gary as (select arg_min(geo_location, city_id) as loc from us_cities where city_name = 'GARY' and state_abbr = 'IN')
select a.address_id, a.customer_id,
       cast(round(2 * 6371008.8 * asin(sqrt(case when (pow(sin(radians(ch.loc.lat - g.geo_location.lat) / 2), 2)
        + cos(radians(g.geo_location.lat)) * cos(radians(ch.loc.lat)) * pow(sin(radians(ch.loc.lon - g.geo_location.lon) / 2), 2)) > 1 then 1.0 else (pow(sin(radians(ch.loc.lat - g.geo_location.lat) / 2), 2)
        + cos(radians(g.geo_location.lat)) * cos(radians(ch.loc.lat)) * pow(sin(radians(ch.loc.lon - g.geo_location.lon) / 2), 2)) end)) / 1609) as integer) as chicago_distance_miles,
       cast(round(2 * 6371008.8 * asin(sqrt(case when (pow(sin(radians(ga.loc.lat - g.geo_location.lat) / 2), 2)
        + cos(radians(g.geo_location.lat)) * cos(radians(ga.loc.lat)) * pow(sin(radians(ga.loc.lon - g.geo_location.lon) / 2), 2)) > 1 then 1.0 else (pow(sin(radians(ga.loc.lat - g.geo_location.lat) / 2), 2)
        + cos(radians(g.geo_location.lat)) * cos(radians(ga.loc.lat)) * pow(sin(radians(ga.loc.lon - g.geo_location.lon) / 2), 2)) end)) / 1609) as integer) as gary_distance_miles
from customer_address a
join gaz g on upper(trim(a.customer_city, ' ')) = g.city_name and upper(trim(a.customer_state, ' ')) = g.state_abbr,
chicago ch, gary ga
