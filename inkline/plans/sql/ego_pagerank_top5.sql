WITH RECURSIVE edges AS (
  SELECT file, line_no, src, dst FROM (
    SELECT file, line_no, parts,
           CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS dst
    FROM (SELECT file, line_no, string_split_regex(v, '\s+') AS parts
          FROM (SELECT file, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM edge_lines)
          WHERE v <> '' AND NOT starts_with(v, '#')))
  WHERE len(parts) >= 2 AND src IS NOT NULL AND dst IS NOT NULL),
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
pos AS (SELECT center, id, rank, row_number() OVER (PARTITION BY center ORDER BY round(rank, 9) DESC, id)::INTEGER AS position FROM ranked)
SELECT center, id, rank, position FROM pos WHERE position <= 5
