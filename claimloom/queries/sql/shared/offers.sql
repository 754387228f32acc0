(SELECT * FROM (
   SELECT 'member_features' AS feature_view, member_id AS entity_id, event_ts, claim_id,
     member_claim_count_30m AS n, member_claim_amount_sum_30m AS total,
     member_claim_amount_avg_30m AS mean
   FROM ${gold}
   UNION ALL
   SELECT 'provider_features', provider_id, event_ts, claim_id,
     provider_claim_count_30m, NULL, provider_claim_amount_avg_30m
   FROM ${gold})
 WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL)
