WITH
changes AS (SELECT DISTINCT * FROM order_feed WHERE o_custkey IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN ingested_at <= LAG(ingested_at) OVER w + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS opens
  FROM changes WINDOW w AS (PARTITION BY o_custkey ORDER BY ingested_at)),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY o_custkey ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT o_custkey, ingested_at, o_orderkey, opens FROM marked ORDER BY o_custkey, ingested_at, opens DESC))
SELECT o_custkey, MIN(ingested_at) AS session_start, MAX(ingested_at) AS session_end,
       COUNT(*) AS change_count, COUNT(DISTINCT o_orderkey) AS order_count
FROM numbered GROUP BY o_custkey, session
