-- The overlooked-player report under the default rules.
WITH {profile}
SELECT player_id, pos AS most_played_position, woba,
  (CAST(beaten AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS percentage
FROM beaten
