-- Active preference demand per state and tag among placed customers.
with tags as (select tag_id, lower(trim(tag_property, ' ')) as tag from recipe_tags),
act as (select s.customer_id, t.tag from customer_survey s left join tags t on t.tag_id = s.tag_id where s.is_active), loc as (
    select distinct a.customer_id, g.state_abbr
    from customer_address a
    join customer_data c on c.customer_id = a.customer_id
    join (select distinct upper(trim(city_name, ' ')) as city_name, upper(trim(state_abbr, ' ')) as state_abbr from us_cities) g
      on upper(trim(a.customer_city, ' ')) = g.city_name and upper(trim(a.customer_state, ' ')) = g.state_abbr
)
select l.state_abbr, a.tag, count(distinct a.customer_id) as customers, count(*) as answers
from loc l join act a on a.customer_id = l.customer_id
group by l.state_abbr, a.tag
