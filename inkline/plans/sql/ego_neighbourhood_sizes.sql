WITH edges AS (
  SELECT file, line_no, src, dst FROM (
    SELECT file, line_no, parts,
           CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS dst
    FROM (SELECT file, line_no, string_split_regex(v, '\s+') AS parts
          FROM (SELECT file, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM edge_lines)
          WHERE v <> '' AND NOT starts_with(v, '#')))
  WHERE len(parts) >= 2 AND src IS NOT NULL AND dst IS NOT NULL),
centers AS (SELECT DISTINCT center_id AS center FROM rank_requests),
hop1 AS (SELECT DISTINCT c.center, e.dst AS id FROM centers c JOIN edges e ON e.src = c.center),
hop2 AS (SELECT DISTINCT h.center, e.dst AS id FROM hop1 h JOIN edges e ON e.src = h.id),
ego AS (SELECT center, center AS id FROM centers UNION SELECT * FROM hop1 UNION SELECT * FROM hop2),
verts AS (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)),
ivert AS (SELECT g.center, g.id FROM ego g JOIN verts v ON v.id = g.id),
iedge AS (SELECT a.center, e.src, e.dst, count(*) AS edges FROM edges e
          JOIN ego a ON a.id = e.src JOIN ego b ON b.id = e.dst AND b.center = a.center
          GROUP BY a.center, e.src, e.dst)
SELECT c.center,
  (SELECT count(*) FROM hop1 x WHERE x.center = c.center) AS hop1,
  (SELECT count(*) FROM hop2 x WHERE x.center = c.center) AS hop2,
  (SELECT count(*) FROM ego x WHERE x.center = c.center) AS ego_ids,
  (SELECT count(*) FROM ivert x WHERE x.center = c.center) AS vertices,
  (SELECT coalesce(sum(edges), 0)::BIGINT FROM iedge x WHERE x.center = c.center) AS edges
FROM centers c
