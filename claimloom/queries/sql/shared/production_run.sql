runs AS (
  SELECT run_id FROM model_versions
  WHERE model_name = 'claim-risk' AND stage = 'Production'
  ORDER BY version_no DESC LIMIT 1)
