-- One row per customer: placed addresses, nearest supplier, first preference, recipe and sessions.
with gaz as (
    select city_name, state_abbr, city_id, geo_location
    from (select upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr,
                 city_id, geo_location,
                 row_number() over (partition by upper(trim(city_name, ' ')), upper(trim(state_abbr, ' ')) order by city_id) as r
          from us_cities) t
    where r = 1
), sup as (
    select s.supplier_id, g.geo_location as loc
    from supplier_info s
    left join gaz g on upper(trim(s.supplier_city, ' ')) = g.city_name and upper(trim(s.supplier_state, ' ')) = g.state_abbr
), pairs as (
    select g.city_name, g.state_abbr, s.supplier_id,
           round(2 * 6371008.8 * asin(sqrt(case when x > 1 then 1.0 else x end)) / 1609, 1) as d
    from (select g.*, s.supplier_id as sid, s.loc,
                 pow(sin(radians(s.loc.lat - g.geo_location.lat) / 2), 2)
                 + cos(radians(g.geo_location.lat)) * cos(radians(s.loc.lat))
                   * pow(sin(radians(s.loc.lon - g.geo_location.lon) / 2), 2) as x
          from gaz g, sup s) g
    join sup s on s.supplier_id = g.sid
), nearest as (
    select city_name, state_abbr, supplier_id, d from (
        select *, row_number() over (partition by city_name, state_abbr order by d asc nulls last, supplier_id) as r
        from pairs) t where r = 1
), placed as (
    select a.customer_id, n.supplier_id, n.d
    from customer_address a
    join customer_data c on c.customer_id = a.customer_id
    join gaz g on upper(trim(a.customer_city, ' ')) = g.city_name and upper(trim(a.customer_state, ' ')) = g.state_abbr
    left join nearest n on n.city_name = g.city_name and n.state_abbr = g.state_abbr
), best as (
    select customer_id, count(*) as located_addresses,
           arg_min(supplier_id, (d is null, d, supplier_id)) as nearest_supplier_id,
           arg_min(d, (d is null, d, supplier_id)) as distance_miles
    from placed group by customer_id
), tags as (
    select tag_id, lower(trim(tag_property, ' ')) as tag from recipe_tags
), act as (
    select s.customer_id, t.tag from customer_survey s left join tags t on t.tag_id = s.tag_id where s.is_active
), p1 as (
    select customer_id, tag as preference_1 from (
        select customer_id, tag, row_number() over (partition by customer_id order by tag asc nulls last) as r from act) t
    where r = 1
), sugg as (
    select lower(trim(replace(raw, '"', ''), ' ')) as recipe_tag, min(recipe_name) as suggested_recipe
    from (select recipe_name, unnest(tag_list) as raw from recipe) t group by 1
), sess as (
    select user_id, count(distinct session_id) as sessions from website_activity
    where user_id is not null and session_id is not null group by user_id
)
select c.customer_id, c.email, coalesce(b.located_addresses, 0) as located_addresses,
       b.nearest_supplier_id, b.distance_miles, p1.preference_1, s.suggested_recipe,
       coalesce(w.sessions, 0) as sessions
from customer_data c
left join best b on b.customer_id = c.customer_id
left join p1 on p1.customer_id = c.customer_id
left join sugg s on s.recipe_tag = p1.preference_1
left join sess w on w.user_id = c.customer_id
