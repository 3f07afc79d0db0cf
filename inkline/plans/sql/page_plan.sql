WITH p AS (SELECT group_name, CASE WHEN topic_limit <= 100 THEN [start_offset::BIGINT]
                                   WHEN start_offset >= topic_limit THEN []::BIGINT[]
                                   ELSE range(start_offset, topic_limit, 100) END AS starts,
                CASE WHEN topic_limit <= 100 THEN topic_limit ELSE 100 END AS size FROM crawl_groups),
x AS (SELECT group_name, unnest(starts) AS start, generate_subscripts(starts, 1) AS page_no, size FROM p),
u AS (SELECT group_name, page_no::INTEGER AS page_no, start::INTEGER AS start, size::INTEGER AS size,
             'https://forum.example.org/group/' || group_name || '/discussion?start=' || start::VARCHAR || '&limit=' || size::VARCHAR AS url
      FROM x),
s AS (SELECT url, page_id FROM listing_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT u.group_name, u.page_no, u.start, u.size, u.url, s.page_id AS stored_page_id FROM u LEFT JOIN s ON s.url = u.url
