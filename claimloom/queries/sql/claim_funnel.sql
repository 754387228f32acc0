SELECT ingest_day, count(*) AS claims, count(*) FILTER (l) AS logged,
  count(*) FILTER (d) AS decided,
  count(*) FILTER (o) AS settled, count(*) FILTER (l AND d AND o) AS completed,
  count(*) FILTER (NOT (l OR d OR o)) AS untouched
FROM (
  SELECT min(ingest_ts)::DATE AS ingest_day,
    claim_id IN (SELECT claim_id FROM inference_logs) AS l,
    claim_id IN (SELECT claim_id FROM decision_events) AS d,
    claim_id IN (SELECT claim_id FROM outcome_events) AS o
  FROM ${bronze} WHERE claim_id <> '' GROUP BY claim_id)
GROUP BY ingest_day
