-- Cohort members ranked by rate, then id, within each position.
WITH {profile}
SELECT pos AS most_played_position,
  CAST(ROW_NUMBER() OVER (PARTITION BY pos ORDER BY woba, player_id) AS INTEGER) AS rank, player_id, woba
FROM cohort
