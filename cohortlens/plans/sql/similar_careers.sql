-- The ten inducted players most like each reported player, from every pair at a position.
WITH {profile},
career_totals AS (
  SELECT player_id, COALESCE(SUM(g), 0) AS g, COALESCE(SUM(ab), 0) AS ab, COALESCE(SUM(r), 0) AS r, COALESCE(SUM(h), 0) AS h,
    COALESCE(SUM(doubles), 0) AS doubles, COALESCE(SUM(triples), 0) AS triples, COALESCE(SUM(hr), 0) AS hr,
    COALESCE(SUM(rbi), 0) AS rbi, COALESCE(SUM(bb), 0) AS bb, COALESCE(SUM(so), 0) AS so, COALESCE(SUM(sb), 0) AS sb
  FROM batting GROUP BY player_id
),
compared AS (
  SELECT e.player_id, m.player_id AS member_id, e.pos,
    300000 - CAST(15 * abs(a.g - b.g) + 4 * abs(a.ab - b.ab) + 30 * abs(a.r - b.r) + 20 * abs(a.h - b.h)
      + 60 * abs(a.doubles - b.doubles) + 75 * abs(a.triples - b.triples) + 150 * abs(a.hr - b.hr)
      + 30 * abs(a.rbi - b.rbi) + 12 * abs(a.bb - b.bb) + 2 * abs(a.so - b.so) + 15 * abs(a.sb - b.sb) AS BIGINT) AS parts
  FROM eligible e JOIN cohort m ON m.pos = e.pos
  JOIN career_totals a ON a.player_id = e.player_id JOIN career_totals b ON b.player_id = m.player_id
),
placed AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY parts DESC, member_id) AS INTEGER) AS place FROM compared
)
SELECT player_id, member_id, pos AS most_played_position, place, CAST(parts AS DOUBLE) / 300 AS similarity
FROM placed WHERE place <= 10
