-- Each distinct batting row once, with its number of copies.
SELECT player_id, year_id, stint, team_id, lg_id, g, ab, r, h, doubles, triples, hr, rbi, sb, cs, bb, so,
  ibb, hbp, sh, sf, gidp, CAST(COUNT(*) AS BIGINT) AS copies
FROM batting
GROUP BY player_id, year_id, stint, team_id, lg_id, g, ab, r, h, doubles, triples, hr, rbi, sb, cs, bb, so,
  ibb, hbp, sh, sf, gidp
