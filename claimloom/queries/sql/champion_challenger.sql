WITH RECURSIVE ${request_inputs},
contenders AS (
  SELECT arg_max(run_id, version_no) FILTER (stage = 'Production') AS champion,
    arg_max(run_id, version_no) AS challenger
  FROM model_versions WHERE model_name = 'claim-risk'),
runs AS (SELECT unnest([champion, challenger]) AS run_id FROM contenders),
${tree_scores},
decided AS (SELECT *, tree_score AS risk_score, ${decision} AS decision FROM scores)
SELECT a.decision AS champion_decision, b.decision AS challenger_decision, count(*) AS requests,
  sum(claim_amount) AS amount_sum, avg(a.risk_score) AS champion_score_avg,
  avg(b.risk_score) AS challenger_score_avg
FROM inputs JOIN decided a USING (x) JOIN decided b USING (x)
WHERE a.run_id = (SELECT champion FROM contenders)
  AND b.run_id = (SELECT challenger FROM contenders)
GROUP BY ALL
