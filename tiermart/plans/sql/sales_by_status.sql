WITH
cur_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM order_feed) WHERE _rn = 1)
SELECT o_orderstatus AS order_status, COUNT(*) AS order_count,
       CASE o_orderstatus WHEN 'O' THEN 'Open' WHEN 'F' THEN 'Fulfilled' WHEN 'P' THEN 'Pending' ELSE o_orderstatus END AS label
FROM cur_orders GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
