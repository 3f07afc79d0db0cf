WITH edges AS (
  SELECT file, line_no, src, dst FROM (
    SELECT file, line_no, parts,
           CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS src,
           CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS dst
    FROM (SELECT file, line_no, string_split_regex(v, '\s+') AS parts
          FROM (SELECT file, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM edge_lines)
          WHERE v <> '' AND NOT starts_with(v, '#')))
  WHERE len(parts) >= 2 AND src IS NOT NULL AND dst IS NOT NULL),
degrees AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src)
SELECT e.dst AS id, sum(1 / d.out_degree) AS value FROM edges e JOIN degrees d ON d.src = e.src GROUP BY e.dst
