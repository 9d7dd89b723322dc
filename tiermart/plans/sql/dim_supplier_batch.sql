WITH
cur_suppliers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY s_suppkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, s_suppkey DESC NULLS LAST, s_name DESC NULLS LAST, s_address DESC NULLS LAST, s_nationkey DESC NULLS LAST, s_phone DESC NULLS LAST, s_acctbal DESC NULLS LAST, s_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM supplier_feed) WHERE _rn = 1),
geo AS (
  SELECT n.n_nationkey, n.n_name, r.r_name
  FROM nation_ref n LEFT JOIN region_ref r ON n.n_regionkey = r.r_regionkey)
SELECT s.s_suppkey AS supplier_key, s.s_name AS supplier_name, s.s_address AS supplier_address,
       s.s_phone AS supplier_phone, COALESCE(g.n_name, 'Unknown') AS supplier_nation,
       COALESCE(g.r_name, 'Unknown') AS supplier_region
FROM cur_suppliers s LEFT JOIN geo g ON s.s_nationkey = g.n_nationkey
