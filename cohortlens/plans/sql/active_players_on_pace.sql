-- Active players against inducted players at the position after equally many seasons.
WITH {profile},
season_sums AS (
  SELECT player_id, year_id, COALESCE(SUM(num_m), 0) AS num_m, COALESCE(SUM(den), 0) AS den FROM terms GROUP BY player_id, year_id
),
running AS (
  SELECT player_id, ROW_NUMBER() OVER through AS seasons, SUM(num_m) OVER through AS num_m, SUM(den) OVER through AS den
  FROM season_sums WINDOW through AS (PARTITION BY player_id ORDER BY year_id)
),
paces AS (
  SELECT player_id, seasons,
    CASE WHEN den = 0 THEN 0.0 ELSE CAST(num_m AS DOUBLE) / CAST(den * 1000 AS DOUBLE) END AS pace
  FROM running
),
members AS (SELECT c.pos, s.seasons, s.pace FROM cohort c JOIN paces s ON s.player_id = c.player_id),
active AS (
  SELECT p.player_id, p.pos, p.woba, (SELECT MAX(seasons) FROM paces s WHERE s.player_id = p.player_id) AS seasons
  FROM profile p WHERE NOT p.ind AND p.last_year >= 2017 AND p.pos IN ('C', 'OF', '1B', '2B', '3B', 'SS')
),
counted AS (
  SELECT a.player_id, a.pos, a.seasons, a.woba, COUNT(m.pos) AS n, COUNT(m.pos) FILTER (WHERE m.pace < a.woba) AS ahead_of
  FROM active a LEFT JOIN members m ON m.pos = a.pos AND m.seasons = a.seasons GROUP BY ALL
)
SELECT player_id, pos AS most_played_position, seasons, woba, n, ahead_of,
  CASE WHEN n = 0 THEN 0.0 ELSE (CAST(ahead_of AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 END AS percentage
FROM counted
