WITH
valid_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM (SELECT * FROM order_feed WHERE o_orderstatus IN ('F', 'P', 'O') AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'))) WHERE _rn = 1),
judged AS (
  SELECT *, COALESCE(o_orderstatus IN ('F', 'P', 'O'), false) AS good_status,
         COALESCE(o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'), false) AS good_priority
  FROM order_feed),
ranked AS (
  SELECT r.*, v.o_orderkey AS silver_key, v.change_seq AS silver_seq, v.ingested_at AS silver_at
  FROM judged r LEFT JOIN valid_orders v ON r.o_orderkey = v.o_orderkey
  WHERE NOT (r.good_status AND r.good_priority))
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority,
       o_comment, change_seq, timezone('UTC', ingested_at) AS ingested_at,
       concat_ws(',', CASE WHEN NOT good_status THEN 'valid_orderstatus' END, CASE WHEN NOT good_priority THEN 'valid_priority' END) AS failed_rules,
       CASE WHEN silver_key IS NULL THEN 'absent'
            WHEN COALESCE(change_seq, -1) > COALESCE(silver_seq, -1) THEN 'behind'
            WHEN COALESCE(change_seq, -1) = COALESCE(silver_seq, -1) AND ingested_at > silver_at THEN 'behind'
            ELSE 'current' END AS silver_state
FROM ranked
