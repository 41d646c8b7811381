-- The three most expensive line items of each automobile-segment customer.
with m as (
    select c.c_custkey, o.o_orderkey
    from orders o
    join customer c on o.o_custkey = c.c_custkey
    where c.c_mktsegment = 'AUTOMOBILE' and o.o_orderpriority = '1-URGENT'
), ranked as (
    select m.c_custkey, l.l_orderkey, l.l_partkey, l.l_quantity, l.l_extendedprice,
           row_number() over (partition by m.c_custkey
                              order by l.l_extendedprice desc nulls last, l.l_orderkey,
                                       l.l_linenumber, l.l_partkey, l.l_quantity) as r
    from m
    join lineitem l on l.l_orderkey = m.o_orderkey
)
select c_custkey, cast(r as integer) as part_spent_rank, l_orderkey, l_partkey, l_quantity, l_extendedprice
from ranked
where r <= 3
