WITH
dates AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS snapshot_date FROM order_feed),
orders AS (
  SELECT * FROM (
    SELECT snapshot_date, o.*, row_number() OVER (
      PARTITION BY snapshot_date, o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC, o_custkey DESC NULLS LAST, o_orderstatus DESC, o_totalprice DESC) AS _rn
    FROM dates JOIN order_feed o ON o.ingested_at < snapshot_date + INTERVAL 1 DAY
    WHERE o_orderstatus IN ('F', 'P', 'O')
      AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')) WHERE _rn = 1),
customers AS (
  SELECT * FROM (
    SELECT snapshot_date, c.*, row_number() OVER (
      PARTITION BY snapshot_date, c_custkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC, c_name DESC NULLS LAST, c_address DESC NULLS LAST,
               c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST) AS _rn
    FROM dates JOIN customer_feed c ON c.ingested_at < snapshot_date + INTERVAL 1 DAY) WHERE _rn = 1)
SELECT o.snapshot_date, c.c_mktsegment AS market_segment, COUNT(*) AS open_orders,
       CAST(SUM(o_totalprice) AS DECIMAL(28,2)) AS open_value_usd
FROM orders o LEFT JOIN customers c ON o.snapshot_date = c.snapshot_date AND o.o_custkey = c.c_custkey
WHERE o_orderstatus = 'O' GROUP BY 1, 2
