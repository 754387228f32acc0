WITH RECURSIVE ${request_inputs},
${production_run},
${tree_scores}
SELECT request_id, date_trunc('millisecond', received_ts) AS ts, claim_id, member_id, provider_id,
  policy_id, ${decision} AS decision, risk_score,
  if(run_id IS NULL, 'fallback', 'models:/claim-risk/Production') AS model_version,
  'dev' AS features_version
FROM (
  SELECT *, coalesce(tree_score, ${fallback_score}) AS risk_score
  FROM inputs LEFT JOIN scores USING (x))
