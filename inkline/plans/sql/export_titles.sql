SELECT oid, coalesce(title, 'null') AS line FROM store_docs WHERE (1 + floor((epoch_us(created_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 1200000000))::BIGINT = 1
