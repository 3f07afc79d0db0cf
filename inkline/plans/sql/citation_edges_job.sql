WITH tv AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS v FROM dump_lines),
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
                 CASE WHEN regexp_full_match(regexp_replace(payload, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL THEN TRY_CAST(regexp_replace(payload, '^\s+|\s+$', '', 'g') AS BIGINT) END AS dst FROM filled WHERE tag = '%')
SELECT file, line_no, src, dst FROM cites WHERE src IS NOT NULL AND dst IS NOT NULL
