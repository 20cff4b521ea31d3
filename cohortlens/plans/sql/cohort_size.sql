-- Cohort members per reported position, zeros included.
WITH {profile},
labels AS (SELECT unnest(['C', 'OF', '1B', '2B', '3B', 'SS']) AS pos)
SELECT l.pos AS most_played_position, CAST(COALESCE(n.n, 0) AS BIGINT) AS n
FROM labels l LEFT JOIN cohort_n n ON l.pos = n.pos
