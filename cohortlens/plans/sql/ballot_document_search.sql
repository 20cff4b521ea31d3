-- Players turned down by the writers and inducted by others.
WITH {profile},
m AS (
  SELECT player_id, COUNT(*) AS matches FROM halloffame
  WHERE (voted_by = 'BBWAA' AND inducted = 'N') OR (voted_by <> 'BBWAA' AND inducted = 'Y')
  GROUP BY player_id
  HAVING bool_or(voted_by = 'BBWAA') AND bool_or(voted_by <> 'BBWAA')
)
SELECT c.player_id,
  CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba,
  c.last_year, m.matches
FROM career c JOIN m ON c.player_id = m.player_id
