SELECT DISTINCT model_version, risk_score AS threshold,
  count(*) FILTER (positive) OVER flagged AS true_positives,
  count(*) FILTER (NOT positive) OVER flagged AS false_positives,
  sum(payout_amount) OVER flagged AS flagged_payout,
  count(*) OVER flagged / count(*) OVER model AS flagged_share,
  true_positives / count(*) OVER flagged AS flagged_precision,
  true_positives / nullif(count(*) FILTER (positive) OVER model, 0) AS recall,
  false_positives / nullif(count(*) FILTER (NOT positive) OVER model, 0) AS false_positive_rate
FROM ${judged}
WINDOW model AS (PARTITION BY model_version), flagged AS (model ORDER BY risk_score DESC)
