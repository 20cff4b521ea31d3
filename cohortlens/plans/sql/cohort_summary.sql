-- Per position: cohort size, spread, threshold, median, mean and candidates found.
WITH {profile},
med AS (
  SELECT r.pos, r.woba AS median_woba FROM cohort_rank r JOIN cohort_n n ON r.pos = n.pos
  WHERE r.rnk = CAST(ceil(0.5 * n.n) AS BIGINT)
),
st AS (SELECT pos, MIN(woba) AS min_woba, AVG(woba) AS mean_woba, MAX(woba) AS max_woba FROM cohort GROUP BY pos),
found AS (SELECT pos, COUNT(*) AS c FROM eligible GROUP BY pos)
SELECT t.pos AS most_played_position, CAST(t.n AS BIGINT) AS n, st.min_woba, t.threshold, med.median_woba,
  st.mean_woba, st.max_woba, CAST(COALESCE(found.c, 0) AS BIGINT) AS candidates
FROM thresholds t JOIN st ON t.pos = st.pos JOIN med ON t.pos = med.pos LEFT JOIN found ON t.pos = found.pos
