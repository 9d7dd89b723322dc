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
LEFT JOIN cur_offers ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
