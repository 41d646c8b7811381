-- Urgent orders of automobile-segment customers, numbered by price within each customer.
select c.c_custkey, o.o_orderkey, o.o_totalprice, cast(o.o_orderdate as date) as o_orderdate,
       cast(row_number() over (partition by c.c_custkey
                               order by o.o_totalprice desc nulls last, o.o_orderkey) as integer)
           as total_order_price_rank
from orders o
join customer c on o.o_custkey = c.c_custkey
where c.c_mktsegment = 'AUTOMOBILE' and o.o_orderpriority = '1-URGENT'
