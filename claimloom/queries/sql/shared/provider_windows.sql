SELECT provider_id, window_start, window_end, count(*) AS provider_claim_count_30m,
  avg(claim_amount) AS provider_claim_amount_avg_30m
FROM windowed
GROUP BY provider_id, window_start, window_end
