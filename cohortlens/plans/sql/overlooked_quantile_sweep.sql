-- The report at the cohort percentiles 0.25, 0.5 and 0.75.
WITH {profile},
qs AS (SELECT unnest([0.25, 0.5, 0.75]) AS q),
tq AS (
  SELECT qs.q, r.pos, n.n, r.woba AS threshold
  FROM qs CROSS JOIN cohort_rank r JOIN cohort_n n ON r.pos = n.pos
  WHERE r.rnk = CAST(ceil(qs.q * n.n) AS BIGINT)
),
eq AS (
  SELECT tq.q, p.player_id, p.pos, p.woba, tq.n FROM profile p JOIN tq ON p.pos = tq.pos
  WHERE NOT p.ind AND p.last_year < 2017 AND p.total_ab > 4000 AND p.woba > tq.threshold
)
SELECT CAST(q AS DOUBLE) AS q, player_id, pos AS most_played_position, woba,
  (CAST((SELECT COUNT(*) FROM cohort m WHERE m.pos = eq.pos AND m.woba < eq.woba) AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS percentage
FROM eq
