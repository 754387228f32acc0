WITH offers AS (
  FROM ${offers}
  WHERE event_ts BETWEEN TIMESTAMP '2025-06-30 10:00:00' AND TIMESTAMP '2025-06-30 12:00:00')
${store_after_offers}
