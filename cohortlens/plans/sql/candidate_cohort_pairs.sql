-- Candidate and cohort member pairs where the candidate rates higher.
WITH {profile}
SELECT e.player_id AS candidate_id, m.player_id AS member_id, e.pos AS most_played_position,
  e.woba AS candidate_woba, m.woba AS member_woba
FROM eligible e JOIN cohort m ON e.pos = m.pos AND m.woba < e.woba
