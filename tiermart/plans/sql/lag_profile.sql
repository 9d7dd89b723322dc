WITH
cur_lines AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY l_orderkey, l_linenumber
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, l_orderkey DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_linenumber DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM lineitem_feed) WHERE _rn = 1),
valid_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM (SELECT * FROM order_feed WHERE o_orderstatus IN ('F', 'P', 'O') AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'))) WHERE _rn = 1),
dated AS (
  SELECT l_shipmode AS ship_mode, l_shipdate - o_orderdate AS ship, l_commitdate - o_orderdate AS "commit",
         l_receiptdate - o_orderdate AS receipt
  FROM cur_lines LEFT JOIN valid_orders ON l_orderkey = o_orderkey),
lags AS (
  SELECT ship_mode, 'ship' AS lag, ship AS days FROM dated
  UNION ALL SELECT ship_mode, 'commit', "commit" FROM dated
  UNION ALL SELECT ship_mode, 'receipt', receipt FROM dated)
SELECT ship_mode, lag, count(*) AS line_count, count(days) AS measured_lines, min(days)::INT AS min_days,
       max(days)::INT AS max_days, avg(days) AS mean_days, count(*) FILTER (days < 0) AS negative_lines
FROM lags GROUP BY ship_mode, lag
