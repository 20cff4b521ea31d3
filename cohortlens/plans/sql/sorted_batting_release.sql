-- The merged batting table in its published order, numbered.
SELECT ROW_NUMBER() OVER (ORDER BY player_id NULLS FIRST, year_id NULLS FIRST, stint NULLS FIRST, team_id NULLS FIRST,
  lg_id NULLS FIRST, g NULLS FIRST, ab NULLS FIRST, r NULLS FIRST, h NULLS FIRST, doubles NULLS FIRST, triples NULLS FIRST,
  hr NULLS FIRST, rbi NULLS FIRST, sb NULLS FIRST, cs NULLS FIRST, bb NULLS FIRST, so NULLS FIRST, ibb NULLS FIRST,
  hbp NULLS FIRST, sh NULLS FIRST, sf NULLS FIRST, gidp NULLS FIRST) AS row_no, *
FROM ({merge_batting_updates})
