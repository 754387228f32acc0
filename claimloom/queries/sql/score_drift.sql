WITH binned AS (
  SELECT model_uri AS subject, CASE WHEN ts >= DATE '2025-06-27' THEN ts::DATE END AS period,
    least(floor(20 * risk_score), 19) AS bin
  FROM ${log} WHERE risk_score BETWEEN 0 AND 1),
${drift}
SELECT subject AS model_uri, period AS log_day, baseline_rows, current_rows, psi, cdf_gap FROM drift
