-- Non-inducted players above the threshold, floor and cutoff.
WITH {profile}
SELECT player_id, pos AS most_played_position, woba, total_ab, last_year, threshold FROM eligible
