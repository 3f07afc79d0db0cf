WITH RECURSIVE tv AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS v FROM dump_lines),
tg AS (SELECT file, line_no, v,
         CASE WHEN starts_with(v, '#index') THEN 'index'
              WHEN substr(v, 1, 1) = '#' AND substr(v, 2, 1) IN ('*', '@', 't', 'c', '%', '!') THEN substr(v, 2, 1)
         END AS tag FROM tv),
tags AS (SELECT file, line_no, v, tag,
           CASE WHEN tag = 'index' THEN substr(v, 7) WHEN tag IS NOT NULL THEN substr(v, 3) ELSE v END AS payload
         FROM tg),
filled AS (SELECT *,
  last_value(CASE WHEN tag = 'index' THEN regexp_replace(payload, '^\s+|\s+$', '', 'g') END IGNORE NULLS)
    OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur_id,
  last_value(CASE WHEN tag = '*' THEN payload END IGNORE NULLS)
    OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur_title
  FROM tags),
cites AS (SELECT file, line_no, v, cur_id, CASE WHEN regexp_full_match(cur_id, '[+-]?[0-9]+') AND TRY_CAST(cur_id AS BIGINT) IS NOT NULL THEN TRY_CAST(cur_id AS BIGINT) END AS src,
                 CASE WHEN regexp_full_match(regexp_replace(payload, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL THEN TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) END AS dst FROM filled WHERE tag = '%'),
edges AS (SELECT src, dst FROM cites WHERE src IS NOT NULL AND dst IS NOT NULL),
verts AS (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)),
m AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY src, dst),
w AS (SELECT src, dst, n::DOUBLE / sum(n) OVER (PARTITION BY src) AS w FROM m),
d(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM verts
  UNION ALL
  SELECT w.dst, 0.85 * sum(d.delta * w.w) FROM d JOIN w ON w.src = d.id WHERE d.delta > 0.01 GROUP BY w.dst),
r AS (SELECT id, sum(delta) AS r FROM d GROUP BY id),
ptitles AS (SELECT id, title FROM (
    SELECT CASE WHEN regexp_full_match(regexp_replace(payload, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL THEN TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id, coalesce(cur_title, '') AS title, file, line_no
    FROM filled WHERE tag = 'index')
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1),
pr AS (SELECT id, r * count(*) OVER () / sum(r) OVER () AS rank FROM r)
SELECT p.id, p.rank, coalesce(t.title, '') AS title FROM pr p LEFT JOIN ptitles t ON t.id = p.id
