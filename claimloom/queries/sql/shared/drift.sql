-- Each period of the relation "binned" against the baseline, which is the null period.
drift AS (
  WITH counts AS (SELECT subject, period, bin, count(*) AS n FROM binned GROUP BY ALL),
  grid AS (
    SELECT g.*, coalesce(b.n, 0) AS before, coalesce(c.n, 0) AS after
    FROM (SELECT DISTINCT subject, period, unnest(range(20)) AS bin FROM counts) g
    LEFT JOIN counts b ON b.subject = g.subject AND b.period IS NULL AND b.bin = g.bin
    LEFT JOIN counts c ON c.subject = g.subject AND c.period = g.period AND c.bin = g.bin
    WHERE g.period IS NOT NULL),
  shares AS (
    SELECT *, before / nullif(sum(before) OVER w, 0) AS p, after / sum(after) OVER w AS q
    FROM grid WINDOW w AS (PARTITION BY subject, period))
  SELECT subject, period, sum(before)::BIGINT AS baseline_rows, sum(after)::BIGINT AS current_rows,
    sum((raised_q - raised_p) * ln(raised_q / raised_p)) FILTER (p IS NOT NULL) AS psi,
    max(abs(gap)) AS cdf_gap
  FROM (
    SELECT *, greatest(p, 1e-6) AS raised_p, greatest(q, 1e-6) AS raised_q,
      sum(q - p) OVER (PARTITION BY subject, period ORDER BY bin) AS gap
    FROM shares)
  GROUP BY ALL)
