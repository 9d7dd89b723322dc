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
FROM cur_parts p
