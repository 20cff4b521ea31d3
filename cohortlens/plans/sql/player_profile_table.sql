-- One profile per player under the default rules.
WITH {profile}
SELECT player_id, pos AS most_played_position, last_year, woba, total_ab,
  CASE WHEN ind THEN 'Y' ELSE 'N' END AS inducted
FROM profile
