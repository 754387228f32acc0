WITH RECURSIVE links AS (
  SELECT DISTINCT member_id, provider_id
  FROM decision_events
  WHERE '' NOT IN (claim_id, member_id, provider_id)
    AND claim_id IN (SELECT claim_id FROM outcome_events WHERE outcome = 'FRAUD_CONFIRMED')),
reachable(origin, provider_id) AS (
  SELECT provider_id, provider_id FROM links
  UNION
  SELECT origin, b.provider_id
  FROM reachable JOIN links a USING (provider_id) JOIN links b USING (member_id)),
entities AS (
  SELECT DISTINCT unnest(['member', 'provider']) AS entity_type,
    unnest([member_id, provider_id]) AS entity_id, ring_id
  FROM links
  JOIN (SELECT provider_id, min(origin) AS ring_id FROM reachable GROUP BY ALL) USING (provider_id))
SELECT *, count(*) FILTER (entity_type = 'member') OVER ring AS ring_members,
  count(*) FILTER (entity_type = 'provider') OVER ring AS ring_providers
FROM entities
WINDOW ring AS (PARTITION BY ring_id)
