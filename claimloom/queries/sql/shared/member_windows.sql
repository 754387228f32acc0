SELECT member_id, window_start, window_end, count(*) AS member_claim_count_30m,
  sum(claim_amount) AS member_claim_amount_sum_30m, avg(claim_amount) AS member_claim_amount_avg_30m
FROM windowed
GROUP BY member_id, window_start, window_end
