WITH tv AS (SELECT file, line_no, regexp_replace(value, '\r$', '') AS v FROM dump_lines),
tg AS (SELECT file, line_no, v,
         CASE WHEN starts_with(v, '#index') THEN 'index'
              WHEN substr(v, 1, 1) = '#' AND substr(v, 2, 1) IN ('*', '@', 't', 'c', '%', '!') THEN substr(v, 2, 1)
         END AS tag FROM tv),
tags AS (SELECT file, line_no, v, tag,
           CASE WHEN tag = 'index' THEN substr(v, 7) WHEN tag IS NOT NULL THEN substr(v, 3) ELSE v END AS payload
         FROM tg)
SELECT file, line_no, tag, payload FROM tags
