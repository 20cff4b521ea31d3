-- Whom the three table-based reports name, side by side.
WITH a AS ({overlooked_candidates}), b AS ({overlooked_players_only}), c AS ({overlooked_by_appearance}),
ids AS (SELECT player_id FROM a UNION SELECT player_id FROM b UNION SELECT player_id FROM c)
SELECT i.player_id, a.most_played_position AS default_position, a.percentage AS default_percentage,
  b.most_played_position AS players_only_position, b.players_beaten_percentage AS players_only_percentage,
  c.most_played_position AS by_appearance_position, c.percentage AS by_appearance_percentage,
  COALESCE(a.most_played_position = b.most_played_position AND b.most_played_position = c.most_played_position, false) AS agree
FROM ids i LEFT JOIN a ON a.player_id = i.player_id LEFT JOIN b ON b.player_id = i.player_id LEFT JOIN c ON c.player_id = i.player_id
