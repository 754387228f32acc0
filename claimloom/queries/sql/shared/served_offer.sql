feature_view, entity_id, event_ts, n AS claim_count_30m,
  total::FLOAT AS claim_amount_sum_30m, mean::FLOAT AS claim_amount_avg_30m
