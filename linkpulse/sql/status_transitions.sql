-- uses: _records, _checked, _decoded, _ev
, l AS (SELECT *, lag(status) OVER (PARTITION BY key ORDER BY rk) AS prev FROM ev)
SELECT log_partition, log_offset, key, ts, prev AS from_status, status AS to_status
FROM l WHERE prev IS NOT NULL AND status IS DISTINCT FROM prev
