SELECT preset, model_uri, decision AS logged_decision,
  CASE WHEN risk_score >= decline_from THEN 'DECLINE'
    WHEN risk_score >= review_from THEN 'REVIEW' ELSE 'APPROVE' END AS new_decision,
  count(*) AS predictions, count(*) / sum(count(*)) OVER (PARTITION BY preset, model_uri) AS share
FROM (
  SELECT *, unnest(['serving', 'strict']) AS preset, unnest([0.99, 0.75]) AS decline_from,
    unnest([0.90, 0.50]) AS review_from
  FROM inference_logs
  -- Tested as text: isnan is answered from Parquet statistics, which leave NaN out.
  WHERE risk_score::VARCHAR NOT LIKE '%nan')
GROUP BY 1, 2, 3, 4
