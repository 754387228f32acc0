-- The quality on labelled gold of each run in the relation "runs".
inputs AS (
  SELECT label = 1 AS positive, ${input_list} AS x FROM gold_history WHERE label IN (0, 1)),
${tree_scores},
quality AS (
  SELECT run_id, count(*) AS row_count, count(*) FILTER (positive) AS positives, ${auc} AS auc,
    avg(-ln(if(positive, kept, 1 - kept))) AS log_loss
  FROM (
    SELECT *, least(greatest(tree_score, 1e-15), 1 - 1e-15) AS kept, ${mid_rank}
    FROM inputs JOIN scores USING (x)
    WINDOW by_score AS (PARTITION BY run_id ORDER BY tree_score))
  GROUP BY run_id)
