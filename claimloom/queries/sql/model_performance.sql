WITH ranking AS (
  SELECT model_version, ${auc} AS auc
  FROM (
    SELECT *, ${mid_rank} FROM ${judged}
    WINDOW by_score AS (PARTITION BY model_version ORDER BY risk_score))
  GROUP BY model_version)
SELECT model_version, count(*) AS claims, count(*) - count(outcome) AS pending,
  count(*) FILTER (positive) AS adverse, coalesce(sum(payout_amount), 0) AS payout_sum,
  avg(positive::INT) FILTER (decision = 'DECLINE') AS decline_precision,
  avg((decision = 'DECLINE')::INT) FILTER (positive) AS decline_recall, any_value(auc) AS auc
FROM ${pairs} LEFT JOIN ranking USING (model_version)
GROUP BY model_version
