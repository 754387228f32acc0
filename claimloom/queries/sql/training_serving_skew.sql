WITH history AS (
  FROM ${offers}
  QUALIFY row_number() OVER (
    PARTITION BY feature_view, entity_id, event_ts ${newest_offer_first}) = 1),
compared AS (
  SELECT t.event_ts::DATE AS event_day, s.event_ts IS NULL AS cold,
    replace(t.feature_view, 'features', 'claim_')
      || unnest(['count_30m', 'amount_sum_30m', 'amount_avg_30m']) AS feature,
    unnest([t.n, t.total, t.mean]) AS trained, unnest([s.n, s.total, s.mean]) AS served
  FROM ${offers} t
  ASOF LEFT JOIN history s ON s.feature_view = t.feature_view AND s.entity_id = t.entity_id
    AND s.event_ts < date_trunc('hour', t.event_ts))
SELECT event_day, feature, count(*) AS row_count, count(*) FILTER (cold) AS cold_rows,
  count(*) FILTER (trained = coalesce(served, 0)) AS equal_rows, avg(trained) AS trained_avg,
  avg(coalesce(served, 0)) AS served_avg, avg(abs(trained - coalesce(served, 0))) AS gap_avg
FROM compared
WHERE trained IS NOT NULL
GROUP BY ALL
