WITH observed AS (
  FROM (
    SELECT CASE WHEN event_ts >= DATE '2025-06-27' THEN event_ts::DATE END AS period,
      log_claim_amount, is_api, no_attachments, COLUMNS('_30m$')
    FROM ${gold} WHERE event_ts IS NOT NULL)
  UNPIVOT (value FOR subject IN (COLUMNS(* EXCLUDE (period))))),
${decile_bins},
${drift}
SELECT subject AS feature, period AS event_day, baseline_rows, current_rows, psi, cdf_gap FROM drift
