SELECT 'orders_enriched' AS model_name, (SELECT COUNT(DISTINCT o_orderkey) FROM order_feed) AS row_count
UNION ALL SELECT 'dim_customer_batch', (SELECT COUNT(DISTINCT c_custkey) FROM customer_feed)
UNION ALL SELECT 'dim_part_batch', (SELECT COUNT(DISTINCT p_partkey) FROM part_feed)
UNION ALL SELECT 'dim_supplier_batch', (SELECT COUNT(DISTINCT s_suppkey) FROM supplier_feed)
UNION ALL SELECT 'fact_order_batch', (SELECT COUNT(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem_feed
                                      WHERE l_orderkey IN (SELECT o_orderkey FROM order_feed)))
