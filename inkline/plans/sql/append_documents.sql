WITH nv AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS v, strpos(regexp_replace(value, '\r$', ''), ' ') AS k FROM numbered_lines),
ns AS (SELECT file, line_no, v, CASE WHEN k > 0 THEN substr(v, 1, k - 1) ELSE v END AS idt,
              CASE WHEN k > 0 THEN substr(v, k + 1) END AS rest FROM nv),
tl AS (SELECT file, line_no, regexp_extract(file, '^title-(.*)\.txt$', 1) AS sfx, TRY_CAST(idt AS BIGINT) AS id,
              coalesce(rest, '') AS title FROM ns WHERE regexp_matches(file, '^title-(.*)\.txt$') AND regexp_full_match(idt, '[+-]?[0-9]+') AND TRY_CAST(idt AS BIGINT) IS NOT NULL),
dl AS (SELECT line_no, regexp_extract(file, '^detail-(.*)\.txt$', 1) AS sfx, coalesce(rest, v) AS detail
       FROM ns WHERE regexp_matches(file, '^detail-(.*)\.txt$')),
docs AS (SELECT t.file, t.line_no, t.id, t.title, coalesce(d.detail, '') AS detail
         FROM tl t LEFT JOIN dl d ON d.sfx = t.sfx AND d.line_no = t.line_no)
SELECT id, title, detail, 2 * count(*) AS copies FROM docs GROUP BY id, title, detail
