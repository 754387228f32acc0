WITH ${request_inputs},
observed AS (
  SELECT period, unnest(${input_names}) AS subject, unnest(x) AS value
  FROM (
    SELECT received_ts::DATE AS period, x FROM inputs
    UNION ALL
    SELECT NULL, ${input_list} FROM gold_history)),
${decile_bins},
${drift}
SELECT subject AS feature, period AS request_day, baseline_rows, current_rows, psi, cdf_gap
FROM drift
