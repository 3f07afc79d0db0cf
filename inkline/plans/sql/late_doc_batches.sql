WITH b AS (SELECT oid, id, inserted_at, (1 + floor((epoch_us(created_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 1200000000))::BIGINT AS batch_no,
                  (1 + floor((epoch_us(inserted_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 1200000000))::BIGINT AS arrival_batch FROM store_docs)
SELECT oid, id, batch_no, arrival_batch,
       floor((epoch_us(inserted_at) - epoch_us(make_timestamptz(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') + ((batch_no + 1) - 1) * 1200000000))) / 1000000)::BIGINT AS delay_s
FROM b WHERE arrival_batch > batch_no
