-- Normalised gazetteer keys held by more than one row.
select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
       count(*) as rows, list(city_id order by city_id) as city_ids,
       count(distinct geo_location) as locations
from us_cities
group by 1, 2
having count(*) >= 2
