-- Career rate, last season and at-bats from the string documents.
WITH d AS (SELECT player_id, CASE WHEN regexp_replace(year_id, '^ +| +$', '', 'g') = '' THEN 0 WHEN regexp_full_match(regexp_replace(year_id, '^ +| +$', '', 'g'), '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(regexp_replace(year_id, '^ +| +$', '', 'g'), '\.0$', '') AS INTEGER) END AS year_id, CASE WHEN regexp_full_match(regexp_replace(ab, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(ab, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS ab, CASE WHEN regexp_full_match(regexp_replace(h, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(h, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS h, CASE WHEN regexp_full_match(regexp_replace(doubles, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(doubles, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS doubles, CASE WHEN regexp_full_match(regexp_replace(triples, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(triples, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS triples, CASE WHEN regexp_full_match(regexp_replace(hr, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(hr, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS hr, CASE WHEN regexp_full_match(regexp_replace(bb, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(bb, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS bb, CASE WHEN regexp_full_match(regexp_replace(ibb, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(ibb, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS ibb, CASE WHEN regexp_full_match(regexp_replace(hbp, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(hbp, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS hbp, CASE WHEN regexp_full_match(regexp_replace(sf, '^ +| +$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(sf, '^ +| +$', '', 'g') AS DOUBLE) ELSE 0.0 END AS sf FROM batting_docs),
w AS (SELECT season AS year_id, CAST(w_bb * 1000 AS BIGINT) AS m_bb, CAST(w_hbp * 1000 AS BIGINT) AS m_hbp,
  CAST(w_1b * 1000 AS BIGINT) AS m_1b, CAST(w_2b * 1000 AS BIGINT) AS m_2b, CAST(w_3b * 1000 AS BIGINT) AS m_3b,
  CAST(w_hr * 1000 AS BIGINT) AS m_hr FROM woba_weights),
s AS (SELECT d.player_id,
  SUM(m_bb * (bb - ibb) + m_hbp * hbp + m_1b * (h - doubles - triples - hr) + m_2b * doubles + m_3b * triples + m_hr * hr) AS num,
  SUM(ab + bb - ibb + hbp + sf) AS den, SUM(ab) AS total_ab, MAX(d.year_id) AS last_year
  FROM d JOIN w ON d.year_id = w.year_id GROUP BY d.player_id)
SELECT player_id, CASE WHEN den = 0 THEN NULL ELSE num / (den * 1000.0) END AS career_woba,
  lpad(CAST(last_year AS VARCHAR), 4, '0') AS retirement_year, CAST(total_ab AS DOUBLE) AS total_ab FROM s
