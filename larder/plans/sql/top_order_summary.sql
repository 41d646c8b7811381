-- The three dearest urgent orders of each automobile-segment customer.
with m as (
    select c.c_custkey, o.o_orderkey, o.o_totalprice,
           row_number() over (partition by c.c_custkey
                              order by o.o_totalprice desc nulls last, o.o_orderkey) as r
    from orders o
    join customer c on o.o_custkey = c.c_custkey
    where c.c_mktsegment = 'AUTOMOBILE' and o.o_orderpriority = '1-URGENT'
)
select c_custkey,
       string_agg(cast(o_orderkey as varchar), ', ' order by o_orderkey) as order_numbers,
       cast(sum(cast(o_totalprice as decimal(18, 2))) as double) as total_spent
from m
where r <= 3
group by c_custkey
