-- Each value of the relation "observed", binned by the deciles of the null period.
deciles AS (
  SELECT subject,
    list_distinct([sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)]) AS edges
  FROM (
    SELECT subject, list(value ORDER BY value) AS sorted
    FROM observed WHERE period IS NULL GROUP BY subject)),
binned AS (
  SELECT subject, period, coalesce(len([edge FOR edge IN edges IF edge < value]), 0) AS bin
  FROM observed LEFT JOIN deciles USING (subject))
