WITH logged AS (
  SELECT claim_id, count(*) AS n,
    list_sort(list(DISTINCT (decision, risk_score, model_uri))) AS answers
  FROM inference_logs GROUP BY claim_id),
sent AS (
  SELECT claim_id, count(*) AS n,
    list_sort(list(DISTINCT (decision, risk_score, model_version))) AS answers
  FROM decision_events GROUP BY claim_id)
SELECT claim_id, coalesce(l.n, 0) AS log_rows, coalesce(s.n, 0) AS event_rows,
  CASE WHEN l.n IS NULL THEN 'no_log' WHEN s.n IS NULL THEN 'no_event'
    WHEN l.answers <> s.answers THEN 'answers_differ' WHEN l.n <> s.n THEN 'counts_differ'
  END AS finding
FROM logged l FULL JOIN sent s USING (claim_id)
WHERE claim_id <> '' AND finding IS NOT NULL
