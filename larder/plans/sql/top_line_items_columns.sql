-- Top three line items of each automobile-segment customer in nine columns.
with m as (
    select c.c_custkey, o.o_orderkey, o.o_totalprice, cast(o.o_orderdate as date) as o_orderdate
    from orders o
    join customer c on o.o_custkey = c.c_custkey
    where c.c_mktsegment = 'AUTOMOBILE' and o.o_orderpriority = '1-URGENT'
), last_date as (
    select c_custkey, max(o_orderdate) as last_order_date from m group by c_custkey
), top_orders as (
    select c_custkey,
           string_agg(cast(o_orderkey as varchar), ', ' order by o_orderkey) as order_numbers,
           cast(sum(cast(o_totalprice as decimal(18, 2))) as double) as total_spent
    from (select *, row_number() over (partition by c_custkey
                                       order by o_totalprice desc nulls last, o_orderkey) as r
          from m) t
    where r <= 3
    group by c_custkey
), lines as (
    select m.c_custkey, l.l_orderkey, l.l_partkey, l.l_quantity, l.l_extendedprice,
           row_number() over (partition by m.c_custkey
                              order by l.l_extendedprice desc nulls last, l.l_orderkey,
                                       l.l_linenumber, l.l_partkey, l.l_quantity) as r
    from m
    join lineitem l on l.l_orderkey = m.o_orderkey
), wide as (
    select c_custkey,
           max(case when r = 1 then l_orderkey end) as part_1_key,
           max(case when r = 1 then l_quantity end) as part_1_quantity,
           max(case when r = 1 then l_extendedprice end) as part_1_total_spent,
           max(case when r = 2 then l_orderkey end) as part_2_key,
           max(case when r = 2 then l_quantity end) as part_2_quantity,
           max(case when r = 2 then l_extendedprice end) as part_2_total_spent,
           max(case when r = 3 then l_orderkey end) as part_3_key,
           max(case when r = 3 then l_quantity end) as part_3_quantity,
           max(case when r = 3 then l_extendedprice end) as part_3_total_spent,
           count(*) as n_lines
    from lines
    where r <= 3
    group by c_custkey
)
select c_custkey,
       part_1_key, part_1_quantity, part_1_total_spent,
       part_2_key, part_2_quantity, part_2_total_spent,
       part_3_key, part_3_quantity, part_3_total_spent
from wide
