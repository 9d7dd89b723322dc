WITH
cur_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY c_custkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, c_custkey DESC NULLS LAST, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM customer_feed) WHERE _rn = 1),
geo AS (
  SELECT n.n_nationkey, n.n_name, r.r_name
  FROM nation_ref n LEFT JOIN region_ref r ON n.n_regionkey = r.r_regionkey)
SELECT c.c_custkey AS customer_key, c.c_name AS customer_name, c.c_address AS customer_address,
       c.c_phone AS customer_phone, c.c_acctbal AS customer_acctbal, c.c_mktsegment AS customer_segment,
       COALESCE(g.n_name, 'Unknown') AS customer_nation, COALESCE(g.r_name, 'Unknown') AS customer_region
FROM cur_customers c LEFT JOIN geo g ON c.c_nationkey = g.n_nationkey
