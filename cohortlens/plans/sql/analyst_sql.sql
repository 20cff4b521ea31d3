-- Per position: established players, how many were inducted, and their pooled rate.
WITH {profile}
SELECT p.pos AS most_played_position, COUNT(*) AS players, COUNT(*) FILTER (WHERE p.ind) AS inducted,
  (CAST(COUNT(*) FILTER (WHERE p.ind) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE)) * 100.0 AS percentage,
  CASE WHEN SUM(c.den) = 0 THEN 0.0 ELSE CAST(SUM(c.num_m) AS DOUBLE) / CAST(SUM(c.den) * 1000 AS DOUBLE) END AS woba
FROM profile p JOIN career c ON c.player_id = p.player_id
WHERE p.last_year < 2017 AND p.total_ab > 4000
GROUP BY p.pos
