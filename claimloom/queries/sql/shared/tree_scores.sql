-- The score of each run in the relation "runs" for each input list x in the relation "inputs".
tree_nodes AS MATERIALIZED (
  SELECT run_id, tree_id, weight, generate_subscripts(nodes, 1) - 1 AS place,
    unnest(nodes, recursive := true)
  FROM model_trees WHERE run_id IN (SELECT run_id FROM runs)),
walks(x, tree_id, place, tested, before) AS (
  SELECT x, unnest((SELECT list(DISTINCT tree_id) FROM tree_nodes)), 0, NULL::INT, NULL::DOUBLE
  FROM (SELECT DISTINCT x FROM inputs)
  UNION ALL
  SELECT x, tree_id, if(x[feature + 1] <= threshold, left_child, right_child), feature, prediction
  FROM walks JOIN tree_nodes USING (tree_id, place)
  WHERE feature <> -1),
scores AS (
  SELECT run_id, x, 1 / (1 + exp(-2 * sum(weight * prediction ORDER BY tree_id))) AS tree_score
  FROM walks JOIN tree_nodes USING (tree_id, place)
  WHERE feature = -1
  GROUP BY ALL)
