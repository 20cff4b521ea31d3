-- The report with the cohort percentile at 0.5.
WITH {profile},
t5 AS (
  SELECT r.pos, n.n, r.woba AS threshold FROM cohort_rank r JOIN cohort_n n ON r.pos = n.pos
  WHERE r.rnk = CAST(ceil(0.5 * n.n) AS BIGINT)
),
e5 AS (
  SELECT p.player_id, p.pos, p.woba, t5.n FROM profile p JOIN t5 ON p.pos = t5.pos
  WHERE NOT p.ind AND p.last_year < 2017 AND p.total_ab > 4000 AND p.woba > t5.threshold
)
SELECT 0.5::DOUBLE AS q, player_id, pos AS most_played_position, woba,
  (CAST((SELECT COUNT(*) FROM cohort m WHERE m.pos = e5.pos AND m.woba < e5.woba) AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS percentage
FROM e5
