SELECT msg_key AS key, event_ts AS ts, ingest_ts, log_partition, log_offset,
       j ->> '$.name' AS name, j ->> '$.ip' AS ip, j ->> '$.code' AS code,
       CASE WHEN json_type(j, '$.status') IS NULL THEN 'UP' ELSE j ->> '$.status' END AS status,
       coalesce(CAST(j ->> '$.bias' AS DOUBLE), 0.0) AS bias
FROM checked WHERE reason IS NULL
