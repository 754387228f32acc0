WITH binned AS (
  SELECT model_uri, least(floor(20 * risk_score), 19)::INT AS bin, risk_score
  FROM inference_logs WHERE risk_score BETWEEN 0 AND 1)
SELECT model_uri, bin, bin / 20 AS bin_start, count(risk_score) AS predictions,
  count(risk_score) / sum(count(risk_score)) OVER (PARTITION BY model_uri) AS share
FROM (SELECT DISTINCT model_uri, unnest(range(20))::INT AS bin FROM binned)
LEFT JOIN binned USING (model_uri, bin)
GROUP BY model_uri, bin
