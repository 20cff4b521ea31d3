-- The ratio of sums per team and season.
WITH {profile},
t AS (
  SELECT team_id, year_id, COUNT(DISTINCT player_id) AS players,
    CAST(COALESCE(SUM(num_m), 0) AS BIGINT) AS num_m, CAST(COALESCE(SUM(den), 0) AS BIGINT) AS pa
  FROM terms GROUP BY team_id, year_id
)
SELECT team_id, year_id, CAST(players AS BIGINT) AS players, pa,
  CASE WHEN pa = 0 THEN 0.0 ELSE CAST(num_m AS DOUBLE) / CAST(pa * 1000 AS DOUBLE) END AS woba
FROM t
