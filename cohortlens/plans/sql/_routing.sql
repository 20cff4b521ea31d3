-- Shared prelude: text lines classified and typed as batting and appearance records.
trimmed AS (
  SELECT file_name, line_no, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS tl FROM raw_lines
),
split AS (SELECT file_name, line_no, tl, string_split(tl, ',') AS fs FROM trimmed),
classified AS (
  SELECT file_name, line_no, fs,
    CASE WHEN tl = '' THEN 'blank'
      WHEN starts_with(tl, 'playerID') THEN 'header'
      WHEN len(fs) = 7 THEN CASE WHEN list_bool_and(list_transform(fs[2:7], lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) THEN 'batting' ELSE 'bad_value' END
      WHEN len(fs) = 22 THEN CASE WHEN list_bool_and(list_transform(fs[2:16], lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))) THEN 'appearance' ELSE 'bad_value' END
      ELSE 'field_count' END AS kind
  FROM split
),
bat AS (
  SELECT file_name, line_no, fs[1] AS player_id,
    CASE WHEN fs[2] = '' THEN NULL ELSE TRY_CAST(fs[2] AS INTEGER) END AS year_id,
    CASE WHEN fs[3] = '' THEN NULL ELSE TRY_CAST(fs[3] AS INTEGER) END AS ab,
    CASE WHEN fs[4] = '' THEN NULL ELSE TRY_CAST(fs[4] AS INTEGER) END AS h,
    CASE WHEN fs[5] = '' THEN NULL ELSE TRY_CAST(fs[5] AS INTEGER) END AS doubles,
    CASE WHEN fs[6] = '' THEN NULL ELSE TRY_CAST(fs[6] AS INTEGER) END AS triples,
    CASE WHEN fs[7] = '' THEN NULL ELSE TRY_CAST(fs[7] AS INTEGER) END AS hr
  FROM classified WHERE kind = 'batting'
),
app AS (
  SELECT file_name, line_no, fs[1] AS player_id,
    CASE WHEN fs[2] = '' THEN NULL ELSE TRY_CAST(fs[2] AS INTEGER) END AS year_id,
    CASE WHEN fs[3] = '' THEN NULL ELSE TRY_CAST(fs[3] AS INTEGER) END AS g_all,
    CASE WHEN fs[4] = '' THEN NULL ELSE TRY_CAST(fs[4] AS INTEGER) END AS g_batting,
    CASE WHEN fs[5] = '' THEN NULL ELSE TRY_CAST(fs[5] AS INTEGER) END AS g_defense,
    CASE WHEN fs[6] = '' THEN NULL ELSE TRY_CAST(fs[6] AS INTEGER) END AS g_p,
    CASE WHEN fs[7] = '' THEN NULL ELSE TRY_CAST(fs[7] AS INTEGER) END AS g_c,
    CASE WHEN fs[8] = '' THEN NULL ELSE TRY_CAST(fs[8] AS INTEGER) END AS g_1b,
    CASE WHEN fs[9] = '' THEN NULL ELSE TRY_CAST(fs[9] AS INTEGER) END AS g_2b,
    CASE WHEN fs[10] = '' THEN NULL ELSE TRY_CAST(fs[10] AS INTEGER) END AS g_3b,
    CASE WHEN fs[11] = '' THEN NULL ELSE TRY_CAST(fs[11] AS INTEGER) END AS g_ss,
    CASE WHEN fs[12] = '' THEN NULL ELSE TRY_CAST(fs[12] AS INTEGER) END AS g_lf,
    CASE WHEN fs[13] = '' THEN NULL ELSE TRY_CAST(fs[13] AS INTEGER) END AS g_cf,
    CASE WHEN fs[14] = '' THEN NULL ELSE TRY_CAST(fs[14] AS INTEGER) END AS g_rf,
    CASE WHEN fs[15] = '' THEN NULL ELSE TRY_CAST(fs[15] AS INTEGER) END AS g_of,
    CASE WHEN fs[16] = '' THEN NULL ELSE TRY_CAST(fs[16] AS INTEGER) END AS g_dh
  FROM classified WHERE kind = 'appearance'
)
