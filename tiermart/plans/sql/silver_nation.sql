WITH
cur_nations AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY n_nationkey
      ORDER BY n_nationkey DESC NULLS LAST, n_name DESC NULLS LAST, n_regionkey DESC NULLS LAST, n_comment DESC NULLS LAST) AS _rn
    FROM nation_ref) WHERE _rn = 1)
SELECT * FROM cur_nations
