WITH RECURSIVE ${request_inputs},
deployments(requested_uri, features_version) AS (
  VALUES ('models:/claim-risk/12', 'fv-8'), ('models:/claim-risk/Staging', 'fv-8'),
    ('models:/claim-risk/Archived', 'fv-7'), ('models:/claim-risk-lab/Production', 'dev')),
runs AS (
  SELECT deployments.*, run_id, version_no
  FROM deployments
  LEFT JOIN model_versions ON requested_uri IN (
    'models:/' || model_name || '/' || version_no, 'models:/' || model_name || '/' || stage)
  QUALIFY row_number() OVER (PARTITION BY requested_uri ORDER BY version_no DESC, run_id DESC) = 1),
${tree_scores}
SELECT requested_uri, request_id, claim_id, if(tree_score IS NULL, NULL, version_no) AS version_no,
  if(tree_score IS NULL, 'fallback', requested_uri) AS model_version, features_version,
  coalesce(tree_score, ${fallback_score}) AS risk_score, ${decision} AS decision
FROM (SELECT *, unnest((SELECT list(runs) FROM runs), recursive := true) FROM inputs)
LEFT JOIN scores USING (run_id, x)
