WITH lines AS (
  SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, first_arrived_at FROM (
    SELECT *, min(ingested_at) OVER (PARTITION BY l_orderkey, l_linenumber) AS first_arrived_at,
      row_number() OVER (PARTITION BY l_orderkey, l_linenumber
        ORDER BY change_seq DESC NULLS LAST, ingested_at DESC, l_partkey DESC, l_suppkey DESC) AS n
    FROM lineitem_feed) WHERE n = 1),
offers AS (
  SELECT *, row_number() OVER (PARTITION BY ps_partkey, ps_suppkey
    ORDER BY change_seq NULLS FIRST, ingested_at, ps_availqty NULLS FIRST, ps_supplycost NULLS FIRST) AS rank
  FROM partsupp_feed)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, timezone('UTC', first_arrived_at) AS first_arrived_at,
  (arg_max({'cost': o.ps_supplycost}, o.rank) FILTER (o.ingested_at <= first_arrived_at)).cost AS cost_at_arrival,
  (arg_max({'cost': o.ps_supplycost}, o.rank)).cost AS current_cost
FROM lines LEFT JOIN offers o ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
GROUP BY ALL
