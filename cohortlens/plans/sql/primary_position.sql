-- Most-played position with the default tie order.
WITH {profile}
SELECT t.player_id, p.pos AS most_played_position,
  CAST(greatest(t.c, t.p, t.b1, t.b2, t.b3, t.ss, t.dh, t.outf) AS BIGINT) AS games
FROM totals t JOIN positions p ON t.player_id = p.player_id
