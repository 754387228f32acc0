(SELECT feature_view, entity_id, event_ts AT TIME ZONE 'UTC' AS event_ts,
   claim_count_30m, claim_amount_sum_30m, claim_amount_avg_30m
 FROM online_features)
