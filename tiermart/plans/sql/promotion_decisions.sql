WITH
best AS (
  SELECT target_model AS model_name, run_id AS best_run_id, rmse AS best_rmse FROM (
    SELECT *, row_number() OVER (PARTITION BY target_model ORDER BY rmse ASC, run_id ASC) AS _rn
    FROM model_runs WHERE rmse IS NOT NULL) WHERE _rn = 1),
versions AS (SELECT DISTINCT * FROM model_versions),
champ AS (
  SELECT model_name, version AS champion_version, run_id AS champion_run FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS _rn
    FROM versions WHERE alias = 'champion') WHERE _rn = 1),
top AS (SELECT model_name, max(version) AS max_version FROM versions GROUP BY 1),
d AS (
  SELECT b.*, c.champion_version, r.rmse AS champion_rmse, t.max_version
  FROM best b LEFT JOIN champ c ON b.model_name = c.model_name
  LEFT JOIN model_runs r ON c.champion_run = r.run_id
  LEFT JOIN top t ON b.model_name = t.model_name)
SELECT model_name, best_run_id, best_rmse, CAST(champion_version AS INTEGER) AS champion_version, champion_rmse,
       CASE WHEN champion_version IS NULL OR champion_rmse IS NULL OR best_rmse < champion_rmse
            THEN 'promoted' ELSE 'not_promoted' END AS outcome,
       CASE WHEN champion_version IS NULL OR champion_rmse IS NULL OR best_rmse < champion_rmse
            THEN CAST(COALESCE(max_version, 0) + 1 AS INTEGER) END AS new_version
FROM d
