-- Batting with the later release applied as an upsert on (player_id, year_id, stint).
WITH cur AS (
  -- Latest version per key; on equal loaded_at the greatest row wins, NULL ordered below any value.
  SELECT player_id, year_id, stint,
    max({'loaded_at': loaded_at, 'team_id': team_id, 'lg_id': lg_id, 'g': {'known': g IS NOT NULL, 'v': g}, 'ab': {'known': ab IS NOT NULL, 'v': ab}, 'r': {'known': r IS NOT NULL, 'v': r}, 'h': {'known': h IS NOT NULL, 'v': h}, 'doubles': {'known': doubles IS NOT NULL, 'v': doubles}, 'triples': {'known': triples IS NOT NULL, 'v': triples}, 'hr': {'known': hr IS NOT NULL, 'v': hr}, 'rbi': {'known': rbi IS NOT NULL, 'v': rbi}, 'sb': {'known': sb IS NOT NULL, 'v': sb}, 'cs': {'known': cs IS NOT NULL, 'v': cs}, 'bb': {'known': bb IS NOT NULL, 'v': bb}, 'so': {'known': so IS NOT NULL, 'v': so}, 'ibb': {'known': ibb IS NOT NULL, 'v': ibb}, 'hbp': {'known': hbp IS NOT NULL, 'v': hbp}, 'sh': {'known': sh IS NOT NULL, 'v': sh}, 'sf': {'known': sf IS NOT NULL, 'v': sf}, 'gidp': {'known': gidp IS NOT NULL, 'v': gidp}, 'change': change}) AS v
  FROM batting_updates GROUP BY player_id, year_id, stint
)
SELECT b.* FROM batting b
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.player_id = b.player_id AND c.year_id = b.year_id AND c.stint = b.stint)
UNION ALL
SELECT player_id, year_id, stint, v.team_id, v.lg_id, v.g.v AS g, v.ab.v AS ab, v.r.v AS r, v.h.v AS h, v.doubles.v AS doubles, v.triples.v AS triples, v.hr.v AS hr, v.rbi.v AS rbi, v.sb.v AS sb, v.cs.v AS cs, v.bb.v AS bb, v.so.v AS so, v.ibb.v AS ibb, v.hbp.v AS hbp, v.sh.v AS sh, v.sf.v AS sf, v.gidp.v AS gidp
FROM cur WHERE v.change = 'U'
