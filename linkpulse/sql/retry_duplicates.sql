-- uses: _records, _checked
SELECT msg_key AS key, event_ts AS ts, payload, count(*) AS copies,
       arg_min(log_partition, (ingest_ts, log_partition, log_offset)) AS first_log_partition,
       arg_min(log_offset, (ingest_ts, log_partition, log_offset)) AS first_log_offset,
       max(ingest_ts) AS last_ingest_ts
FROM checked WHERE reason IS NULL
GROUP BY msg_key, event_ts, payload HAVING count(*) >= 2
