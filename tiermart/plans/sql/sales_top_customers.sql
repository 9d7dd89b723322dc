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
    FROM customer_feed) WHERE _rn = 1)
SELECT c.c_name AS customer_name, c.c_mktsegment AS market_segment, n.n_name AS nation,
       CAST(SUM(o.o_totalprice) AS DECIMAL(28,2)) AS total_revenue, COUNT(*) AS total_orders,
       AVG(CAST(o.o_totalprice AS DOUBLE)) AS avg_order_value
FROM cur_orders o JOIN cur_customers c ON o.o_custkey = c.c_custkey JOIN nation_ref n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS LAST, customer_name ASC NULLS LAST, market_segment ASC NULLS LAST, nation ASC NULLS LAST
LIMIT 20
