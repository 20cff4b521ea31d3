-- Typed batting rows from the string documents; unreadable counts read 0.
SELECT doc_id, player_id, COALESCE(CASE WHEN regexp_replace(year_id, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(year_id, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(year_id, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS year_id,
  COALESCE(CASE WHEN regexp_replace(stint, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(stint, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(stint, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS stint,
  team_id,
  lg_id,
  COALESCE(CASE WHEN regexp_replace(g, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(g, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(g, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS g,
  COALESCE(CASE WHEN regexp_replace(ab, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(ab, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(ab, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS ab,
  COALESCE(CASE WHEN regexp_replace(r, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(r, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(r, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS r,
  COALESCE(CASE WHEN regexp_replace(h, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(h, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(h, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS h,
  COALESCE(CASE WHEN regexp_replace(doubles, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(doubles, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(doubles, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS doubles,
  COALESCE(CASE WHEN regexp_replace(triples, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(triples, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(triples, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS triples,
  COALESCE(CASE WHEN regexp_replace(hr, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(hr, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(hr, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS hr,
  COALESCE(CASE WHEN regexp_replace(rbi, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(rbi, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(rbi, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS rbi,
  COALESCE(CASE WHEN regexp_replace(sb, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(sb, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(sb, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS sb,
  COALESCE(CASE WHEN regexp_replace(cs, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(cs, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(cs, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS cs,
  COALESCE(CASE WHEN regexp_replace(bb, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(bb, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(bb, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS bb,
  COALESCE(CASE WHEN regexp_replace(so, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(so, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(so, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS so,
  COALESCE(CASE WHEN regexp_replace(ibb, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(ibb, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(ibb, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS ibb,
  COALESCE(CASE WHEN regexp_replace(hbp, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(hbp, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(hbp, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS hbp,
  COALESCE(CASE WHEN regexp_replace(sh, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(sh, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(sh, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS sh,
  COALESCE(CASE WHEN regexp_replace(sf, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(sf, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(sf, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS sf,
  COALESCE(CASE WHEN regexp_replace(gidp, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(gidp, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(gidp, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END, 0) AS gidp
FROM batting_docs
