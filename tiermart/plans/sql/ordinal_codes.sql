WITH
cur_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM order_feed) WHERE _rn = 1),
cur_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY c_custkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, c_custkey DESC NULLS LAST, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM customer_feed) WHERE _rn = 1),
features AS (
  SELECT o.o_orderkey, CAST(o.o_totalprice AS DOUBLE) AS o_totalprice, o.o_orderpriority, o.o_orderstatus,
         c.c_mktsegment, n.n_name
  FROM cur_orders o JOIN cur_customers c ON o.o_custkey = c.c_custkey
  JOIN nation_ref n ON c.c_nationkey = n.n_nationkey),
split AS (
  SELECT *, ('0x' || substr(md5('42:' || CAST(o_orderkey AS VARCHAR)), 1, 8))::BIGINT % 100 < 20 AS is_test
  FROM features),
priority_map AS (
  SELECT v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT o_orderpriority AS v FROM split WHERE NOT is_test AND o_orderpriority IS NOT NULL)),
priority_null AS (
  SELECT CASE WHEN bool_or(o_orderpriority IS NULL) THEN (SELECT CAST(COUNT(*) AS INTEGER) FROM priority_map) ELSE -1 END AS code
  FROM split WHERE NOT is_test),
status_map AS (
  SELECT v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT o_orderstatus AS v FROM split WHERE NOT is_test AND o_orderstatus IS NOT NULL)),
status_null AS (
  SELECT CASE WHEN bool_or(o_orderstatus IS NULL) THEN (SELECT CAST(COUNT(*) AS INTEGER) FROM status_map) ELSE -1 END AS code
  FROM split WHERE NOT is_test),
segment_map AS (
  SELECT v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT c_mktsegment AS v FROM split WHERE NOT is_test AND c_mktsegment IS NOT NULL)),
segment_null AS (
  SELECT CASE WHEN bool_or(c_mktsegment IS NULL) THEN (SELECT CAST(COUNT(*) AS INTEGER) FROM segment_map) ELSE -1 END AS code
  FROM split WHERE NOT is_test),
nation_map AS (
  SELECT v, CAST(dense_rank() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT n_name AS v FROM split WHERE NOT is_test AND n_name IS NOT NULL)),
nation_null AS (
  SELECT CASE WHEN bool_or(n_name IS NULL) THEN (SELECT CAST(COUNT(*) AS INTEGER) FROM nation_map) ELSE -1 END AS code
  FROM split WHERE NOT is_test)
SELECT s.o_orderkey, s.is_test,
  CASE WHEN s.o_orderpriority IS NULL THEN (SELECT code FROM priority_null) ELSE COALESCE(p.code, -1) END AS priority_code,
  CASE WHEN s.o_orderstatus IS NULL THEN (SELECT code FROM status_null) ELSE COALESCE(st.code, -1) END AS status_code,
  CASE WHEN s.c_mktsegment IS NULL THEN (SELECT code FROM segment_null) ELSE COALESCE(sg.code, -1) END AS segment_code,
  CASE WHEN s.n_name IS NULL THEN (SELECT code FROM nation_null) ELSE COALESCE(na.code, -1) END AS nation_code
FROM split s
LEFT JOIN priority_map p ON s.o_orderpriority = p.v
LEFT JOIN status_map st ON s.o_orderstatus = st.v
LEFT JOIN segment_map sg ON s.c_mktsegment = sg.v
LEFT JOIN nation_map na ON s.n_name = na.v
