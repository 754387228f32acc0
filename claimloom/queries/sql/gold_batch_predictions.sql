WITH RECURSIVE inputs AS (SELECT *, ${input_list} AS x FROM ${gold}),
${production_run},
${tree_scores}
SELECT claim_id, event_ts, label, tree_score AS risk_score,
  if(risk_score > 0.5, 1, 0) AS prediction, ${decision} AS decision
FROM inputs JOIN scores USING (x)
