-- uses: _records, _checked, _decoded, _ev
, m AS (
  SELECT *, max(t) OVER (PARTITION BY log_partition ORDER BY log_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - t AS lag_ms FROM ev
)
SELECT log_partition, count(*) AS records, count(*) FILTER (WHERE lag_ms > 0) AS out_of_order,
       CAST(max(lag_ms) AS BIGINT) AS max_lag_ms, CAST(sum(lag_ms) AS BIGINT) AS total_lag_ms
FROM m GROUP BY log_partition
