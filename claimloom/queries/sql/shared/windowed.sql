-- Every row of the relation "claims", once for each of its six sliding windows.
windowed AS (
  SELECT *, window_start + INTERVAL 30 MINUTE AS window_end
  FROM (
    SELECT *,
      time_bucket(INTERVAL 5 MINUTE, event_ts) - unnest(range(6)) * INTERVAL 5 MINUTE
        AS window_start
    FROM claims))
