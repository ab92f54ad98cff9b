SELECT *, epoch_us(ts) // 1000 AS t,
       row_number() OVER (ORDER BY ingest_ts, log_partition, log_offset) AS rk
FROM decoded
