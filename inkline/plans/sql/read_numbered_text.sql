WITH nv AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS v, strpos(regexp_replace(value, '\r$', ''), ' ') AS k FROM numbered_lines),
ns AS (SELECT file, line_no, v, CASE WHEN k > 0 THEN substr(v, 1, k - 1) ELSE v END AS idt,
              CASE WHEN k > 0 THEN substr(v, k + 1) END AS rest FROM nv)
SELECT file, line_no, TRY_CAST(idt AS BIGINT) AS id, coalesce(rest, '') AS text FROM ns WHERE regexp_full_match(idt, '[+-]?[0-9]+') AND TRY_CAST(idt AS BIGINT) IS NOT NULL
