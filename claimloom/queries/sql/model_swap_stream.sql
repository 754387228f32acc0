WITH RECURSIVE ${request_inputs},
runs AS (
  SELECT run_id, version_no, promoted_ts AT TIME ZONE 'UTC' AS since
  FROM model_versions
  WHERE model_name = 'claim-risk' AND promoted_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY promoted_ts ORDER BY version_no DESC) = 1),
${tree_scores}
SELECT request_id, if(tree_score IS NULL, NULL, version_no) AS version_no,
  coalesce(tree_score, ${fallback_score}) AS risk_score, ${decision} AS decision
FROM inputs
ASOF LEFT JOIN runs ON since <= received_ts
LEFT JOIN scores USING (run_id, x)
