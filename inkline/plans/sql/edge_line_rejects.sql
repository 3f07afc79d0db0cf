WITH t AS (SELECT file, line_no, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM edge_lines),
f AS (SELECT file, line_no, value, string_split_regex(v, '\s+') AS parts FROM t
      WHERE v <> '' AND NOT starts_with(v, '#'))
SELECT file, line_no,
       CASE WHEN len(parts) < 2 THEN 'too_few_fields' ELSE 'not_integer' END AS reason, value
FROM f
WHERE len(parts) < 2
   OR NOT regexp_full_match(parts[1], '[+-]?[0-9]+') OR NOT regexp_full_match(parts[2], '[+-]?[0-9]+')
   OR TRY_CAST(parts[1] AS BIGINT) IS NULL OR TRY_CAST(parts[2] AS BIGINT) IS NULL
