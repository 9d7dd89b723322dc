WITH
o AS (SELECT o_orderkey AS k, MIN(ingested_at) AS at FROM order_feed GROUP BY 1),
l AS (SELECT l_orderkey AS k, MIN(ingested_at) AS at FROM lineitem_feed GROUP BY 1),
reached AS (
  SELECT CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN LEAST(a, b) END AS until
  FROM (SELECT (SELECT MAX(ingested_at) FROM order_feed) AS a, (SELECT MAX(ingested_at) FROM lineitem_feed) AS b)),
pairs AS (
  SELECT COALESCE(o.k, l.k) AS order_key, CASE WHEN l.at IS NULL OR o.at <= l.at THEN 'lines' ELSE 'order' END AS missing,
         LEAST(o.at, l.at) AS waiting_since, CASE WHEN o.at IS NOT NULL AND l.at IS NOT NULL THEN GREATEST(o.at, l.at) END AS resolved_at
  FROM o FULL JOIN l ON o.k = l.k)
SELECT pairs.* FROM pairs, reached
WHERE waiting_since + INTERVAL 720 HOUR <= until
  AND (resolved_at IS NULL OR resolved_at > waiting_since + INTERVAL 720 HOUR)
