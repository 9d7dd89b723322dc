WITH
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
SELECT c_custkey, display_name, market_segment, timezone('UTC', edited_at) AS updated_at FROM winners
