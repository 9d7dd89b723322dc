WITH
cur_suppliers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY s_suppkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, s_suppkey DESC NULLS LAST, s_name DESC NULLS LAST, s_address DESC NULLS LAST, s_nationkey DESC NULLS LAST, s_phone DESC NULLS LAST, s_acctbal DESC NULLS LAST, s_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM supplier_feed) WHERE _rn = 1)
SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM cur_suppliers
