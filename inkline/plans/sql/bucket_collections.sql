WITH b AS (SELECT oid, id, (1 + floor((epoch_us(created_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 1200000000))::BIGINT AS batch_no FROM store_docs)
SELECT oid, id, batch_no, make_timestamptz(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') + (batch_no - 1) * 1200000000) AS window_start, make_timestamptz(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') + ((batch_no + 1) - 1) * 1200000000) AS window_end FROM b
