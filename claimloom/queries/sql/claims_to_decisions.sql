WITH RECURSIVE claims AS ${parsed_claims},
${featured},
inputs AS (SELECT *, ${input_list} AS x FROM featured),
${production_run},
${tree_scores}
SELECT message_id, claim_id, event_ts, member_claim_count_30m, provider_claim_count_30m,
  coalesce(tree_score, ${fallback_score}) AS risk_score, ${decision} AS decision
FROM inputs LEFT JOIN scores USING (x)
