(sum(mid_rank) FILTER (positive)
  - count(*) FILTER (positive) * (count(*) FILTER (positive) + 1) / 2)
  / nullif(count(*) FILTER (positive) * count(*) FILTER (NOT positive), 0)
