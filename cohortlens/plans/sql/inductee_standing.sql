-- Where each cohort member stands among inducted peers.
WITH {profile}
SELECT c.player_id, c.pos AS most_played_position, c.woba, CAST(t.n AS BIGINT) AS n,
  CAST((SELECT COUNT(*) FROM cohort m WHERE m.pos = c.pos AND m.woba < c.woba) AS BIGINT) AS below,
  (CAST((SELECT COUNT(*) FROM cohort m WHERE m.pos = c.pos AND m.woba < c.woba) AS DOUBLE) / CAST(t.n AS DOUBLE)) * 100.0 AS percentage,
  c.woba < t.threshold AS below_threshold
FROM cohort c JOIN thresholds t ON c.pos = t.pos
