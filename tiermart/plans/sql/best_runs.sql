SELECT experiment, run_id, rmse, mae, r2 FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY rmse ASC, run_id ASC) AS _rn
  FROM model_runs WHERE rmse IS NOT NULL) WHERE _rn = 1
