-- Career rate over the league rate of the seasons played, weighted by each season's denominator.
WITH {profile},
league AS (
  SELECT t.player_id, CAST(SUM(CAST(round(w.woba * 1000000000) AS BIGINT) * t.den) AS BIGINT) AS total
  FROM terms t JOIN woba_weights w ON w.season = t.year_id GROUP BY t.player_id
),
rated AS (
  SELECT c.player_id, CASE WHEN c.den = 0 THEN 0.0 ELSE CAST(c.num_m AS DOUBLE) / CAST(c.den * 1000 AS DOUBLE) END AS woba,
    CASE WHEN c.den <> 0 THEN CAST(l.total AS DOUBLE) / CAST(c.den * 1000000000 AS DOUBLE) END AS league_woba
  FROM career c JOIN league l ON l.player_id = c.player_id
)
SELECT player_id, woba, league_woba, CASE WHEN league_woba <> 0 THEN woba / league_woba END AS relative_woba FROM rated
