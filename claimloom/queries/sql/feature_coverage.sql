SELECT request_day, feature, count(*) AS requests, count(value) AS hits, requests - hits AS misses,
  hits / requests AS hit_rate
FROM (
  SELECT received_ts::DATE AS request_day,
    m.claim_count_30m::DOUBLE AS member_claim_count_30m,
    m.claim_amount_sum_30m AS member_claim_amount_sum_30m,
    m.claim_amount_avg_30m AS member_claim_amount_avg_30m,
    p.claim_count_30m AS provider_claim_count_30m,
    p.claim_amount_avg_30m AS provider_claim_amount_avg_30m,
    coalesce(m.claim_count_30m, m.claim_amount_sum_30m, m.claim_amount_avg_30m, p.claim_count_30m,
      p.claim_amount_avg_30m) AS "any"
  FROM ${requests}
  ${stored_features})
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (request_day))))
GROUP BY request_day, feature
