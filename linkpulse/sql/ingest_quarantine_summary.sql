-- uses: _records, _checked
SELECT date_trunc('hour', ingest_ts) AS hour_start, reason, count(*) AS records
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
