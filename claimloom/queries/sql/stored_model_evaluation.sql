WITH RECURSIVE runs AS (FROM model_versions SEMI JOIN model_trees USING (run_id)),
${run_quality}
SELECT model_name, version_no, coalesce(row_count, 0) AS row_count,
  coalesce(positives, 0) AS positives, quality.auc, log_loss
FROM runs LEFT JOIN quality USING (run_id)
