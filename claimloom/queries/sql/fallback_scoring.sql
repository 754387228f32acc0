WITH claims AS ${claims},
${featured}
SELECT claim_id, event_ts, member_claim_count_30m, provider_claim_count_30m,
  ${fallback_score} AS risk_score, ${decision} AS decision
FROM (SELECT *, ${input_list} AS x FROM featured)
