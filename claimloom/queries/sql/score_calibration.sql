SELECT model_version, least(floor(10 * risk_score), 9)::INT AS bin, count(*) AS claims,
  avg(risk_score) AS score_avg, avg(positive::INT) AS adverse_rate,
  avg((risk_score - positive::INT) ^ 2) AS brier
FROM ${judged}
GROUP BY ALL
