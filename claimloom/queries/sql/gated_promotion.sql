WITH RECURSIVE contenders AS (
  SELECT model_name, arg_max(run_id, version_no) AS candidate,
    arg_max(run_id, version_no) FILTER (stage = 'Production') AS incumbent
  FROM model_versions GROUP BY model_name),
runs AS (SELECT unnest([candidate, incumbent]) AS run_id FROM contenders),
${run_quality},
winners AS (
  SELECT model_name, candidate
  FROM contenders
  JOIN quality c ON c.run_id = candidate
  LEFT JOIN quality i ON i.run_id = incumbent
  WHERE c.auc >= coalesce(i.auc, 0))
SELECT model_name, version_no,
  CASE WHEN run_id = candidate THEN 'Production'
    WHEN run_id <> candidate AND stage = 'Production' THEN 'Archived' ELSE stage END AS stage,
  quality.auc AS measured_auc
FROM model_versions LEFT JOIN winners USING (model_name) LEFT JOIN quality USING (run_id)
