-- Batting seasons without weights and what they hold.
SELECT year_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT player_id) AS BIGINT) AS players,
  CAST(COALESCE(SUM(ab), 0) AS BIGINT) AS ab
FROM batting WHERE year_id NOT IN (SELECT season FROM woba_weights WHERE season IS NOT NULL)
GROUP BY year_id
