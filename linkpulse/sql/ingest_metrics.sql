-- uses: _records, _checked
, rows AS (SELECT log_partition, count(*) AS row_count FROM link_reports GROUP BY log_partition)
SELECT r.log_partition, row_count, count(*) AS records, row_count - count(*) AS repeated_rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
       max(event_ts) FILTER (WHERE reason IS NULL) AS max_event_ts
FROM checked c JOIN rows r USING (log_partition)
GROUP BY r.log_partition, row_count
