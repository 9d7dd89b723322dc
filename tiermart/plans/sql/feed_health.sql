WITH
changes AS (
  SELECT 'order_feed' AS feed, concat_ws('/', o_orderkey) AS k, change_seq, ingested_at, copies
  FROM (SELECT *, COUNT(*) AS copies FROM order_feed GROUP BY ALL)
  UNION ALL
  SELECT 'lineitem_feed' AS feed, concat_ws('/', l_orderkey, l_linenumber) AS k, change_seq, ingested_at, copies
  FROM (SELECT *, COUNT(*) AS copies FROM lineitem_feed GROUP BY ALL)
  UNION ALL
  SELECT 'customer_feed' AS feed, concat_ws('/', c_custkey) AS k, change_seq, ingested_at, copies
  FROM (SELECT *, COUNT(*) AS copies FROM customer_feed GROUP BY ALL)
  UNION ALL
  SELECT 'part_feed' AS feed, concat_ws('/', p_partkey) AS k, change_seq, ingested_at, copies
  FROM (SELECT *, COUNT(*) AS copies FROM part_feed GROUP BY ALL)
  UNION ALL
  SELECT 'supplier_feed' AS feed, concat_ws('/', s_suppkey) AS k, change_seq, ingested_at, copies
  FROM (SELECT *, COUNT(*) AS copies FROM supplier_feed GROUP BY ALL)
  UNION ALL
  SELECT 'partsupp_feed' AS feed, concat_ws('/', ps_partkey, ps_suppkey) AS k, change_seq, ingested_at, copies
  FROM (SELECT *, COUNT(*) AS copies FROM partsupp_feed GROUP BY ALL)),
judged AS (
  SELECT *,
         MAX(change_seq) OVER (PARTITION BY feed, k ORDER BY ingested_at
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS highest,
         MIN(ingested_at) OVER (PARTITION BY feed, k, change_seq) AS first_use
  FROM changes)
SELECT feed, date_trunc('hour', ingested_at) AS arrival_hour, SUM(copies)::BIGINT AS row_count,
       SUM(copies - 1)::BIGINT AS repeated_rows, COUNT(*) FILTER (WHERE change_seq IS NULL) AS unsequenced_changes,
       COUNT(*) FILTER (WHERE change_seq < highest) AS late_changes,
       COUNT(*) FILTER (WHERE change_seq IS NOT NULL AND ingested_at > first_use) AS conflicting_changes
FROM judged GROUP BY 1, 2
