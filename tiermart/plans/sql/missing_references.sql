WITH
fact AS (
WITH
cur_lines AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY l_orderkey, l_linenumber
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, l_orderkey DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_linenumber DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM lineitem_feed) WHERE _rn = 1),
cur_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM order_feed) WHERE _rn = 1),
cur_offers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ps_partkey, ps_suppkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, ps_partkey DESC NULLS LAST, ps_suppkey DESC NULLS LAST, ps_availqty DESC NULLS LAST, ps_supplycost DESC NULLS LAST, ps_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM partsupp_feed) WHERE _rn = 1)
SELECT o.o_orderdate AS calendar_order_key, l.l_commitdate AS calendar_commit_key,
       l.l_receiptdate AS calendar_receipt_key, l.l_shipdate AS calendar_ship_key, o.o_custkey AS customer_key,
       l.l_partkey AS part_key, l.l_suppkey AS supplier_key, l.l_orderkey AS order_header_code,
       l.l_linenumber AS order_line_code, l.l_quantity AS order_quantity, l.l_extendedprice AS order_extended_price_usd,
       l.l_discount AS order_discount_usd, l.l_tax AS order_tax_usd, ps.ps_supplycost AS part_supply_cost_usd,
       CAST(date_diff('day', o.o_orderdate, l.l_commitdate) AS INTEGER) AS order_commit_lag_days,
       CAST(date_diff('day', o.o_orderdate, l.l_receiptdate) AS INTEGER) AS order_receipt_lag_days,
       CAST(date_diff('day', o.o_orderdate, l.l_shipdate) AS INTEGER) AS order_ship_lag_days
FROM cur_lines l JOIN cur_orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN cur_offers ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey),
customers AS (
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
FROM cur_customers c LEFT JOIN geo g ON c.c_nationkey = g.n_nationkey),
parts AS (
WITH
cur_parts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY p_partkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, p_partkey DESC NULLS LAST, p_name DESC NULLS LAST, p_mfgr DESC NULLS LAST, p_brand DESC NULLS LAST, p_type DESC NULLS LAST, p_size DESC NULLS LAST, p_container DESC NULLS LAST, p_retailprice DESC NULLS LAST, p_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM part_feed) WHERE _rn = 1)
SELECT p_partkey AS part_key, p_name AS part_name, p_mfgr AS part_manufacturer, p_brand AS part_brand,
       p_type AS part_type, p_size AS part_size, p_container AS part_container, p_retailprice AS part_retail_price,
       p_comment AS part_comment
FROM cur_parts p),
suppliers AS (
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
FROM cur_suppliers s LEFT JOIN geo g ON s.s_nationkey = g.n_nationkey)
SELECT 'customer' AS dimension, customer_key AS missing_key, count(*) AS line_count, sum(order_extended_price_usd) AS extended_price_usd
FROM fact WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM customers WHERE customer_key IS NOT NULL) GROUP BY customer_key
UNION ALL
SELECT 'part' AS dimension, part_key AS missing_key, count(*) AS line_count, sum(order_extended_price_usd) AS extended_price_usd
FROM fact WHERE part_key IS NOT NULL AND part_key NOT IN (SELECT part_key FROM parts WHERE part_key IS NOT NULL) GROUP BY part_key
UNION ALL
SELECT 'supplier' AS dimension, supplier_key AS missing_key, count(*) AS line_count, sum(order_extended_price_usd) AS extended_price_usd
FROM fact WHERE supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT supplier_key FROM suppliers WHERE supplier_key IS NOT NULL) GROUP BY supplier_key
