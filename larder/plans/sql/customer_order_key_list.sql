-- Every customer's order keys as one ascending list, with order count and total.
select o_custkey,
       string_agg(cast(o_orderkey as varchar), ', ' order by o_orderkey) as order_numbers,
       count(*) as orders,
       cast(sum(cast(o_totalprice as decimal(18, 2))) as double) as total_price
from orders
where o_custkey is not null
group by o_custkey
