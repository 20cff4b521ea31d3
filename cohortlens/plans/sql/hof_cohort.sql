-- Cohort members under the default rules.
WITH {profile}
SELECT player_id, pos AS most_played_position, woba, last_year FROM cohort
