-- One gazetteer row per normalised city and state (lowest city id kept).
with gaz as (
    select city_name, state_abbr, city_id, state_name, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, upper(trim(state_name, ' ')) as state_name, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' '))
                                    order by city_id) as r
          from us_cities) t
    where r = 1
)
select city_name, state_abbr, city_id, state_name, geo_location from gaz
