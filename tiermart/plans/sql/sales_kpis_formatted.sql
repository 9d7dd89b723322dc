WITH
cur_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM order_feed) WHERE _rn = 1),
k AS (
  SELECT COUNT(*) AS total_orders, SUM(o_totalprice) AS total_revenue,
         AVG(CAST(o_totalprice AS DOUBLE)) AS avg_order_value, COUNT(DISTINCT o_custkey) AS unique_customers
  FROM cur_orders)
SELECT format('{:,.0f}', CAST(total_orders AS DOUBLE)) AS total_orders_text,
       CASE WHEN total_revenue >= 1000000000 THEN '$' || format('{:.1f}', CAST(total_revenue AS DOUBLE) / 1e9) || 'B'
            WHEN total_revenue >= 1000000 THEN '$' || format('{:.1f}', CAST(total_revenue AS DOUBLE) / 1e6) || 'M'
            ELSE '$' || format('{:,.0f}', CAST(total_revenue AS DOUBLE)) END AS total_revenue_text,
       '$' || format('{:,.0f}', avg_order_value) AS avg_order_value_text,
       format('{:,.0f}', CAST(unique_customers AS DOUBLE)) AS unique_customers_text
FROM k
