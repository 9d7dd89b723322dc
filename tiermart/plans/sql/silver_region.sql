WITH
cur_regions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY r_regionkey
      ORDER BY r_regionkey DESC NULLS LAST, r_name DESC NULLS LAST, r_comment DESC NULLS LAST) AS _rn
    FROM region_ref) WHERE _rn = 1)
SELECT * FROM cur_regions
