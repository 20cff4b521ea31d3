-- One batting line per player and season, all seasons.
SELECT player_id, year_id, CAST(COUNT(*) AS BIGINT) AS stints,
  CAST(SUM(ab) AS BIGINT) AS ab, CAST(SUM(h) AS BIGINT) AS h, CAST(SUM(doubles) AS BIGINT) AS doubles,
  CAST(SUM(triples) AS BIGINT) AS triples, CAST(SUM(hr) AS BIGINT) AS hr, CAST(SUM(bb) AS BIGINT) AS bb,
  CAST(SUM(ibb) AS BIGINT) AS ibb, CAST(SUM(hbp) AS BIGINT) AS hbp, CAST(SUM(sf) AS BIGINT) AS sf
FROM batting GROUP BY player_id, year_id
