WITH
cur_offers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ps_partkey, ps_suppkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, ps_partkey DESC NULLS LAST, ps_suppkey DESC NULLS LAST, ps_availqty DESC NULLS LAST, ps_supplycost DESC NULLS LAST, ps_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM partsupp_feed) WHERE _rn = 1)
SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM cur_offers
