-- uses: _records, _checked
SELECT log_partition, log_offset, msg_key, event_ts, payload, reason
FROM checked WHERE reason IS NOT NULL
