WITH tmv AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS v FROM title_lines),
tmk AS (SELECT file, line_no, v, strpos(v, '=') AS k FROM tmv),
tmp AS (SELECT file, line_no, regexp_replace(substr(v, 1, k - 1), '^\s+|\s+$', '', 'g') AS idt, substr(v, k + 1) AS title FROM tmk WHERE k > 0),
tmap AS (SELECT TRY_CAST(idt AS BIGINT) AS id, title FROM tmp WHERE regexp_full_match(idt, '[+-]?[0-9]+') AND TRY_CAST(idt AS BIGINT) IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY TRY_CAST(idt AS BIGINT) ORDER BY file DESC, line_no DESC) = 1)
SELECT id, title FROM tmap
