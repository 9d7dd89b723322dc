WITH
feed AS (SELECT DISTINCT * FROM order_feed),
tidy AS (
  SELECT feed AS arrived, COALESCE(o_orderstatus IN ('F', 'P', 'O') AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'), FALSE) AS passed,
         feed.* REPLACE (
           translate(trim(o_orderstatus, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS o_orderstatus,
           translate(trim(o_orderpriority, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS o_orderpriority)
  FROM feed),
candidates AS (SELECT * EXCLUDE (arrived, passed) FROM tidy WHERE o_orderstatus IN ('F', 'P', 'O') AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW')),
silver AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM candidates) WHERE _rn = 1)
SELECT t.o_orderkey, t.change_seq, t.ingested_at, t.arrived.o_orderstatus AS o_orderstatus,
       t.arrived.o_orderpriority AS o_orderpriority,
       CASE WHEN NOT COALESCE(t.o_orderstatus IN ('F', 'P', 'O') AND t.o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'), FALSE) THEN 'not_repairable'
            WHEN EXISTS (SELECT 1 FROM silver s WHERE s.o_orderkey = t.o_orderkey AND s.change_seq IS NOT DISTINCT FROM t.change_seq
              AND s.ingested_at = t.ingested_at AND s.o_custkey IS NOT DISTINCT FROM t.o_custkey
              AND s.o_orderstatus = t.o_orderstatus AND s.o_totalprice = t.o_totalprice AND s.o_orderdate = t.o_orderdate
              AND s.o_orderpriority = t.o_orderpriority AND s.o_clerk IS NOT DISTINCT FROM t.o_clerk
              AND s.o_shippriority IS NOT DISTINCT FROM t.o_shippriority AND s.o_comment IS NOT DISTINCT FROM t.o_comment)
            THEN 'applied' ELSE 'outdated' END AS outcome
FROM tidy t WHERE NOT passed
