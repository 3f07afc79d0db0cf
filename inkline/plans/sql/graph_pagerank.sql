WITH RECURSIVE edges AS (
  SELECT file, line_no, src, dst FROM (
    SELECT file, line_no, parts,
           CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS dst
    FROM (SELECT file, line_no, string_split_regex(v, '\s+') AS parts
          FROM (SELECT file, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM edge_lines)
          WHERE v <> '' AND NOT starts_with(v, '#')))
  WHERE len(parts) >= 2 AND src IS NOT NULL AND dst IS NOT NULL),
verts AS (SELECT DISTINCT id FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)),
m AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY src, dst),
w AS (SELECT src, dst, n::DOUBLE / sum(n) OVER (PARTITION BY src) AS w FROM m),
d(id, delta) AS (
  SELECT id, 0.15::DOUBLE FROM verts
  UNION ALL
  SELECT w.dst, 0.85 * sum(d.delta * w.w) FROM d JOIN w ON w.src = d.id WHERE d.delta > 0.01 GROUP BY w.dst),
r AS (SELECT id, sum(delta) AS r FROM d GROUP BY id)
SELECT id, r * count(*) OVER () / sum(r) OVER () AS rank FROM r
