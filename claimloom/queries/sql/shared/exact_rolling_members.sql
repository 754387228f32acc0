-- The numbers that the rolling distinct members estimate.
WITH billed AS (
  SELECT provider_id, member_id, event_ts::DATE AS day
  FROM ${claims} WHERE provider_id IS NOT NULL AND member_id IS NOT NULL)
SELECT provider_id, event_day, count(*) FILTER (day = event_day) AS claims,
  count(DISTINCT member_id) FILTER (day = event_day) AS members_1d,
  count(DISTINCT member_id) FILTER (day > event_day - 30) AS members_30d,
  count(DISTINCT member_id) AS members_90d
FROM (SELECT DISTINCT provider_id, day AS event_day FROM billed)
JOIN billed USING (provider_id)
WHERE day BETWEEN event_day - 89 AND event_day
GROUP BY ALL
