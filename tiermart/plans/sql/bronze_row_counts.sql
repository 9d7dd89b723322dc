SELECT 'order_feed' AS table_name, (SELECT COUNT(*) FROM order_feed) AS source_rows, (SELECT COUNT(*) FROM order_feed) AS bronze_rows
UNION ALL
SELECT 'lineitem_feed' AS table_name, (SELECT COUNT(*) FROM lineitem_feed) AS source_rows, (SELECT COUNT(*) FROM lineitem_feed) AS bronze_rows
UNION ALL
SELECT 'customer_feed' AS table_name, (SELECT COUNT(*) FROM customer_feed) AS source_rows, (SELECT COUNT(*) FROM customer_feed) AS bronze_rows
UNION ALL
SELECT 'part_feed' AS table_name, (SELECT COUNT(*) FROM part_feed) AS source_rows, (SELECT COUNT(*) FROM part_feed) AS bronze_rows
UNION ALL
SELECT 'supplier_feed' AS table_name, (SELECT COUNT(*) FROM supplier_feed) AS source_rows, (SELECT COUNT(*) FROM supplier_feed) AS bronze_rows
UNION ALL
SELECT 'partsupp_feed' AS table_name, (SELECT COUNT(*) FROM partsupp_feed) AS source_rows, (SELECT COUNT(*) FROM partsupp_feed) AS bronze_rows
UNION ALL
SELECT 'nation_ref' AS table_name, (SELECT COUNT(*) FROM nation_ref) AS source_rows, (SELECT COUNT(*) FROM nation_ref) AS bronze_rows
UNION ALL
SELECT 'region_ref' AS table_name, (SELECT COUNT(*) FROM region_ref) AS source_rows, (SELECT COUNT(*) FROM region_ref) AS bronze_rows
