-- Gazetteer rows with names and codes trimmed and upper-cased.
select city_id, upper(trim(city_name, ' ')) as city_name, upper(trim(state_name, ' ')) as state_name,
       upper(trim(state_abbr, ' ')) as state_abbr, geo_location
from us_cities
