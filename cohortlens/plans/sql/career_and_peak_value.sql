-- Batting value in wins of each career and of its seven best seasons, beside the cohort's mean score.
WITH {profile},
season_values AS (
  SELECT t.player_id, CASE WHEN w.woba_scale * w.r_w = 0 THEN 0.0 ELSE
    (COALESCE(SUM(num_m), 0) / 1000.0 - w.woba * COALESCE(SUM(den), 0)) / (w.woba_scale * w.r_w) END AS value
  FROM terms t JOIN woba_weights w ON w.season = t.year_id GROUP BY t.player_id, w.season, w.woba, w.woba_scale, w.r_w
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY value DESC) AS place FROM season_values),
valued AS (
  SELECT player_id, SUM(value) AS career_value, SUM(value) FILTER (WHERE place <= 7) AS peak_value FROM ranked GROUP BY player_id
),
means AS (
  SELECT c.pos, AVG((v.career_value + v.peak_value) / 2) AS cohort_score
  FROM cohort c JOIN valued v ON v.player_id = c.player_id GROUP BY c.pos
)
SELECT p.player_id, p.pos AS most_played_position, CASE WHEN p.ind THEN 'Y' ELSE 'N' END AS inducted,
  v.career_value, v.peak_value, (v.career_value + v.peak_value) / 2 AS score, m.cohort_score
FROM profile p JOIN valued v ON v.player_id = p.player_id LEFT JOIN means m ON m.pos = p.pos
