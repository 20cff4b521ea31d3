-- The report after merging the later batting release (default rules).
WITH merged AS ({merge_batting_updates})
SELECT * FROM (
  WITH batting AS (SELECT * FROM merged), {profile}
  SELECT player_id, pos AS most_played_position, woba,
    (CAST(beaten AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS percentage
  FROM beaten
)
