-- Nearest supplier of every gazetteer city on rounded miles (ties to the lowest id).
with gaz as (
    select city_name, state_abbr, city_id, state_name, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, upper(trim(state_name, ' ')) as state_name, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' '))
                                    order by city_id) as r
          from us_cities) t
    where r = 1
), sup as (
    select s.supplier_id, s.supplier_name, g.geo_location as loc
    from supplier_info s
    left join gaz g on upper(trim(s.supplier_city, ' ')) = g.city_name
                   and upper(trim(s.supplier_state, ' ')) = g.state_abbr
), pairs as (
    select g.city_name, g.state_abbr, s.supplier_id, s.supplier_name,
           2 * 6371008.8 * asin(sqrt(case when (pow(sin(radians(s.loc.lat - g.geo_location.lat) / 2), 2)
        + cos(radians(g.geo_location.lat)) * cos(radians(s.loc.lat)) * pow(sin(radians(s.loc.lon - g.geo_location.lon) / 2), 2)) > 1 then 1.0 else (pow(sin(radians(s.loc.lat - g.geo_location.lat) / 2), 2)
        + cos(radians(g.geo_location.lat)) * cos(radians(s.loc.lat)) * pow(sin(radians(s.loc.lon - g.geo_location.lon) / 2), 2)) end)) / 1609 as miles
    from gaz g, sup s
), nearest as (
    select city_name, state_abbr, supplier_id, supplier_name, round(miles, 1) as distance_miles
    from (select *, row_number() over (partition by city_name, state_abbr
                                       order by round(miles, 1) asc nulls last, supplier_id) as r
          from pairs) t
    where r = 1
)
select city_name, state_abbr, supplier_id, supplier_name, distance_miles from nearest
