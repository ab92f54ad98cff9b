-- uses: _records, _checked, _decoded, _ev
, g AS (
  SELECT *, sum(CASE WHEN status = 'DOWN' THEN 0 ELSE 1 END)
              OVER (PARTITION BY key ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nd
  FROM ev
), r AS (
  SELECT *, CASE WHEN status = 'DOWN' THEN nd ELSE nd - 1 END AS run FROM g
)
SELECT key,
       arg_min(log_partition, rk) FILTER (WHERE status = 'DOWN') AS first_log_partition,
       arg_min(log_offset, rk) FILTER (WHERE status = 'DOWN') AS first_log_offset,
       arg_min(ts, rk) FILTER (WHERE status = 'DOWN') AS start_ts,
       arg_max(ts, rk) FILTER (WHERE status = 'DOWN') AS end_ts,
       count(*) FILTER (WHERE status = 'DOWN') AS down_reports,
       max(ts) FILTER (WHERE status = 'UP') AS recovery_ts
FROM r GROUP BY key, run
HAVING count(*) FILTER (WHERE status = 'DOWN') > 0
