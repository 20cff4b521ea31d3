-- Per eligible candidate: cohort members strictly below and the share.
WITH {profile}
SELECT player_id, pos AS most_played_position, CAST(beaten AS BIGINT) AS beaten, CAST(n AS BIGINT) AS n,
  (CAST(beaten AS DOUBLE) / CAST(n AS DOUBLE)) * 100.0 AS percentage
FROM beaten
