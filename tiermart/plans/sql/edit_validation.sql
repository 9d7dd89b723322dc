WITH
edits AS (SELECT DISTINCT * FROM customer_edits),
known AS (SELECT DISTINCT c_custkey FROM customer_feed),
checked AS (
  SELECT e.*, k.c_custkey IS NOT NULL AS known_key,
         COALESCE(e.market_segment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY'), FALSE) AS valid_segment
  FROM edits e LEFT JOIN known k ON e.c_custkey = k.c_custkey)
SELECT edit_id, c_custkey, known_key AND valid_segment AS accepted,
       CASE WHEN NOT known_key THEN 'unknown_customer' WHEN NOT valid_segment THEN 'invalid_segment' END AS reason
FROM checked
