WITH binned AS (
  SELECT subject, period, least(floor(20 * risk_score), 19) AS bin
  FROM (
    SELECT model_uri AS subject, NULL AS period, risk_score FROM inference_logs
    UNION ALL
    SELECT model_version, date_trunc('hour', ts), number
    FROM ${decoded_events} WHERE topic = 'claims_decisions' AND reason IS NULL)
  WHERE risk_score BETWEEN 0 AND 1),
${drift}
SELECT subject AS model_version, period AS hour_start, baseline_rows, current_rows, psi FROM drift
