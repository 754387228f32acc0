SELECT dimension, segment, count(*) AS claims, count(*) FILTER (positive) AS adverse,
  avg(risk_score) AS score_avg, ${auc} AS auc
FROM (
  SELECT *, ${mid_rank}
  FROM ${judged}
  JOIN (
    SELECT DISTINCT claim_id, unnest(['channel', 'procedure_code', 'provider_id']) AS dimension,
      unnest([channel, procedure_code, provider_id]) AS segment
    FROM bronze_claims) USING (claim_id)
  WINDOW by_score AS (PARTITION BY dimension, segment ORDER BY risk_score))
GROUP BY dimension, segment
