SELECT 'customer_feed' AS dataset, 'valid_phone_length' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(LENGTH(c_phone) = 15, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(LENGTH(c_phone) = 15, FALSE)) AS failed
FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS dataset, 'valid_market_segment' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(c_mktsegment IS NOT NULL, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(c_mktsegment IS NOT NULL, FALSE)) AS failed
FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS dataset, 'non_negative_balance' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(c_acctbal >= 0, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(c_acctbal >= 0, FALSE)) AS failed
FROM customer_feed
UNION ALL
SELECT 'lineitem_feed' AS dataset, 'valid_quantity' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(l_quantity >= 1 AND l_quantity <= 100, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(l_quantity >= 1 AND l_quantity <= 100, FALSE)) AS failed
FROM lineitem_feed
UNION ALL
SELECT 'lineitem_feed' AS dataset, 'reasonable_tax' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(l_tax < 0.15, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(l_tax < 0.15, FALSE)) AS failed
FROM lineitem_feed
UNION ALL
SELECT 'lineitem_feed' AS dataset, 'reasonable_discount' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(l_discount < 0.10, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(l_discount < 0.10, FALSE)) AS failed
FROM lineitem_feed
UNION ALL
SELECT 'nation_ref' AS dataset, 'valid_nation_name' AS rule, 'fail' AS action,
       COUNT(*) FILTER (WHERE COALESCE(n_name IS NOT NULL AND LENGTH(n_name) > 0, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(n_name IS NOT NULL AND LENGTH(n_name) > 0, FALSE)) AS failed
FROM nation_ref
UNION ALL
SELECT 'order_feed' AS dataset, 'valid_orderstatus' AS rule, 'drop' AS action,
       COUNT(*) FILTER (WHERE COALESCE(o_orderstatus IN ('F', 'P', 'O'), FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(o_orderstatus IN ('F', 'P', 'O'), FALSE)) AS failed
FROM order_feed
UNION ALL
SELECT 'order_feed' AS dataset, 'valid_priority' AS rule, 'drop' AS action,
       COUNT(*) FILTER (WHERE COALESCE(o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'), FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '4-NOT SPECIFIED', '5-LOW'), FALSE)) AS failed
FROM order_feed
UNION ALL
SELECT 'part_feed' AS dataset, 'positive_size' AS rule, 'fail' AS action,
       COUNT(*) FILTER (WHERE COALESCE(p_size > 0, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(p_size > 0, FALSE)) AS failed
FROM part_feed
UNION ALL
SELECT 'part_feed' AS dataset, 'positive_retail_price' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(p_retailprice > 0, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(p_retailprice > 0, FALSE)) AS failed
FROM part_feed
UNION ALL
SELECT 'partsupp_feed' AS dataset, 'sufficient_inventory' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(ps_availqty >= 100, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(ps_availqty >= 100, FALSE)) AS failed
FROM partsupp_feed
UNION ALL
SELECT 'partsupp_feed' AS dataset, 'reasonable_cost' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(ps_supplycost < 900, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(ps_supplycost < 900, FALSE)) AS failed
FROM partsupp_feed
UNION ALL
SELECT 'region_ref' AS dataset, 'valid_region_name' AS rule, 'fail' AS action,
       COUNT(*) FILTER (WHERE COALESCE(r_name IS NOT NULL AND LENGTH(r_name) > 0, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(r_name IS NOT NULL AND LENGTH(r_name) > 0, FALSE)) AS failed
FROM region_ref
UNION ALL
SELECT 'supplier_feed' AS dataset, 'positive_supplier_balance' AS rule, 'warn' AS action,
       COUNT(*) FILTER (WHERE COALESCE(s_acctbal >= 0, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(s_acctbal >= 0, FALSE)) AS failed
FROM supplier_feed
UNION ALL
SELECT 'supplier_feed' AS dataset, 'valid_supplier_name' AS rule, 'fail' AS action,
       COUNT(*) FILTER (WHERE COALESCE(s_name IS NOT NULL, FALSE)) AS passed,
       COUNT(*) FILTER (WHERE NOT COALESCE(s_name IS NOT NULL, FALSE)) AS failed
FROM supplier_feed
ORDER BY dataset, rule
