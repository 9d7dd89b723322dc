WITH
cur_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM order_feed) WHERE _rn = 1),
cur_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY c_custkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, c_custkey DESC NULLS LAST, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM customer_feed) WHERE _rn = 1),
model AS (
  SELECT o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_totalprice, o.o_orderdate, o.o_orderpriority,
         c.c_name, c.c_mktsegment, n.n_name
  FROM cur_orders o
  LEFT JOIN cur_customers c ON o.o_custkey = c.c_custkey
  LEFT JOIN nation_ref n ON c.c_nationkey = n.n_nationkey
  WHERE o.o_orderdate >= DATE '1995-01-01')
SELECT c_mktsegment AS market_segment, CAST(SUM(o_totalprice) AS DOUBLE) / NULLIF(COUNT(DISTINCT o_orderkey), 0) AS avg_order_value FROM model GROUP BY 1 ORDER BY 1 NULLS LAST
