WITH
cur_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY c_custkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, c_custkey DESC NULLS LAST, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM customer_feed) WHERE _rn = 1),
edits AS (SELECT DISTINCT * FROM customer_edits),
known AS (SELECT DISTINCT c_custkey FROM customer_feed),
checked AS (
  SELECT e.*, k.c_custkey IS NOT NULL AS known_key,
         COALESCE(e.market_segment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY'), FALSE) AS valid_segment
  FROM edits e LEFT JOIN known k ON e.c_custkey = k.c_custkey),
winners AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY edited_at DESC, edit_id DESC) AS _rn
    FROM checked WHERE known_key AND valid_segment) WHERE _rn = 1)
SELECT c.c_custkey, COALESCE(w.display_name, c.c_name) AS display_name,
       COALESCE(w.market_segment, c.c_mktsegment) AS market_segment
FROM cur_customers c LEFT JOIN winners w ON c.c_custkey = w.c_custkey
