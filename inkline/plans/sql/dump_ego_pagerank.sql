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
centers AS (SELECT 42::BIGINT AS center),
hop1 AS (SELECT DISTINCT c.center, e.dst AS id FROM centers c JOIN edges e ON e.src = c.center),
hop2 AS (SELECT DISTINCT h.center, e.dst AS id FROM hop1 h JOIN edges e ON e.src = h.id),
ego AS (SELECT center, center AS id FROM centers UNION SELECT * FROM hop1 UNION SELECT * FROM hop2),
verts AS (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)),
ivert AS (SELECT g.center, g.id FROM ego g JOIN verts v ON v.id = g.id),
iedge AS (SELECT a.center, e.src, e.dst, count(*) AS edges FROM edges e
          JOIN ego a ON a.id = e.src JOIN ego b ON b.id = e.dst AND b.center = a.center
          GROUP BY a.center, e.src, e.dst),
w AS (SELECT center, src, dst, edges::DOUBLE / sum(edges) OVER (PARTITION BY center, src) AS w FROM iedge),
d(center, id, delta) AS (
  SELECT center, id, 0.15::DOUBLE FROM ivert
  UNION ALL
  SELECT w.center, w.dst, 0.85 * sum(d.delta * w.w) FROM d JOIN w ON w.center = d.center AND w.src = d.id
  WHERE d.delta > 0.01 GROUP BY w.center, w.dst),
r AS (SELECT center, id, sum(delta) AS r FROM d GROUP BY center, id),
ranked AS (SELECT center, id, r * count(*) OVER (PARTITION BY center) / sum(r) OVER (PARTITION BY center) AS rank FROM r),
pos AS (SELECT center, id, rank, row_number() OVER (PARTITION BY center ORDER BY round(rank, 9) DESC, id)::INTEGER AS position FROM ranked),
ptitles AS (SELECT id, title FROM (
    SELECT CASE WHEN regexp_full_match(regexp_replace(payload, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL THEN TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id, coalesce(cur_title, '') AS title, file, line_no
    FROM filled WHERE tag = 'index')
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1),
titled AS (SELECT p.center, p.id, p.rank, p.position, coalesce(t.title, '') AS title FROM pos p LEFT JOIN ptitles t ON t.id = p.id)
SELECT center, id, rank, position, title FROM titled
