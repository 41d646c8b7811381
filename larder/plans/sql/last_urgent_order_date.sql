-- Latest urgent order date of each automobile-segment customer.
select c.c_custkey, max(cast(o.o_orderdate as date)) as last_order_date, count(*) as orders
from orders o
join customer c on o.o_custkey = c.c_custkey
where c.c_mktsegment = 'AUTOMOBILE' and o.o_orderpriority = '1-URGENT'
group by c.c_custkey
