WITH
valid_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY o_orderkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, o_orderkey DESC NULLS LAST, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM (SELECT * FROM order_feed WHERE o_orderstatus IN ('F', 'P', 'O') AND o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'))) WHERE _rn = 1),
cur_lines AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY l_orderkey, l_linenumber
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, l_orderkey DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_linenumber DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM lineitem_feed) WHERE _rn = 1),
cur_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY c_custkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, c_custkey DESC NULLS LAST, c_name DESC NULLS LAST, c_address DESC NULLS LAST, c_nationkey DESC NULLS LAST, c_phone DESC NULLS LAST, c_acctbal DESC NULLS LAST, c_mktsegment DESC NULLS LAST, c_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM customer_feed) WHERE _rn = 1),
cur_parts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY p_partkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, p_partkey DESC NULLS LAST, p_name DESC NULLS LAST, p_mfgr DESC NULLS LAST, p_brand DESC NULLS LAST, p_type DESC NULLS LAST, p_size DESC NULLS LAST, p_container DESC NULLS LAST, p_retailprice DESC NULLS LAST, p_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM part_feed) WHERE _rn = 1),
cur_suppliers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY s_suppkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, s_suppkey DESC NULLS LAST, s_name DESC NULLS LAST, s_address DESC NULLS LAST, s_nationkey DESC NULLS LAST, s_phone DESC NULLS LAST, s_acctbal DESC NULLS LAST, s_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM supplier_feed) WHERE _rn = 1),
cur_offers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ps_partkey, ps_suppkey
      ORDER BY change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST, ps_partkey DESC NULLS LAST, ps_suppkey DESC NULLS LAST, ps_availqty DESC NULLS LAST, ps_supplycost DESC NULLS LAST, ps_comment DESC NULLS LAST, change_seq DESC NULLS LAST, ingested_at DESC NULLS LAST) AS _rn
    FROM partsupp_feed) WHERE _rn = 1),
cur_nations AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY n_nationkey
      ORDER BY n_nationkey DESC NULLS LAST, n_name DESC NULLS LAST, n_regionkey DESC NULLS LAST, n_comment DESC NULLS LAST) AS _rn
    FROM nation_ref) WHERE _rn = 1),
cur_regions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY r_regionkey
      ORDER BY r_regionkey DESC NULLS LAST, r_name DESC NULLS LAST, r_comment DESC NULLS LAST) AS _rn
    FROM region_ref) WHERE _rn = 1)
SELECT 'bronze' AS layer, 'order_feed' AS table_name, (SELECT COUNT(*) FROM order_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'lineitem_feed' AS table_name, (SELECT COUNT(*) FROM lineitem_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'customer_feed' AS table_name, (SELECT COUNT(*) FROM customer_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'part_feed' AS table_name, (SELECT COUNT(*) FROM part_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'supplier_feed' AS table_name, (SELECT COUNT(*) FROM supplier_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'partsupp_feed' AS table_name, (SELECT COUNT(*) FROM partsupp_feed) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'nation_ref' AS table_name, (SELECT COUNT(*) FROM nation_ref) AS row_count
UNION ALL
SELECT 'bronze' AS layer, 'region_ref' AS table_name, (SELECT COUNT(*) FROM region_ref) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'order_feed' AS table_name, (SELECT COUNT(*) FROM valid_orders) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'lineitem_feed' AS table_name, (SELECT COUNT(*) FROM cur_lines) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'customer_feed' AS table_name, (SELECT COUNT(*) FROM cur_customers) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'part_feed' AS table_name, (SELECT COUNT(*) FROM cur_parts) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'supplier_feed' AS table_name, (SELECT COUNT(*) FROM cur_suppliers) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'partsupp_feed' AS table_name, (SELECT COUNT(*) FROM cur_offers) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'nation_ref' AS table_name, (SELECT COUNT(*) FROM cur_nations) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'region_ref' AS table_name, (SELECT COUNT(*) FROM cur_regions) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'dim_customer' AS table_name, (SELECT COUNT(*) FROM cur_customers) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'dim_part' AS table_name, (SELECT COUNT(*) FROM cur_parts) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'dim_supplier' AS table_name, (SELECT COUNT(*) FROM cur_suppliers) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'fact_order' AS table_name, (SELECT COUNT(*) FROM cur_lines) AS row_count
