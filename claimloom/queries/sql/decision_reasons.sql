WITH RECURSIVE inputs AS (SELECT *, ${input_list} AS x FROM ${gold}),
${production_run},
${tree_scores},
credits AS (
  SELECT x, tested, sum(2 * weight * (prediction - before)) AS credit
  FROM walks JOIN tree_nodes USING (tree_id, place)
  GROUP BY ALL)
SELECT claim_id, event_ts, tree_score AS risk_score, feature, coalesce(credit, 0) AS contribution
FROM (
  SELECT *, unnest(range(8)) AS tested,
    unnest(${input_names}) AS feature
  FROM inputs JOIN scores USING (x)
  WHERE tree_score >= 0.90)
LEFT JOIN credits USING (x, tested)
