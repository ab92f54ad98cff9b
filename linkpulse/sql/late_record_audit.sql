-- uses: _records, _checked, _decoded, _ev
, s AS (
  SELECT e.*, max(t) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM ev e
), w AS (
  SELECT 'tumbling' AS window_kind, s.*, (t // 10000) * 10000 AS ws, (t // 10000) * 10000 + 10000 AS we FROM s
  UNION ALL
  SELECT 'hopping' AS window_kind, s.*, k * 5000 AS ws, k * 5000 + 10000 AS we
  FROM s, LATERAL (SELECT unnest(range(greatest(0, (s.t - 10000) // 5000 + 1), s.t // 5000 + 1)) AS k)
)
SELECT window_kind, log_partition, log_offset, key, ts, ws AS window_start_ms, we AS window_end_ms,
       st AS st_ms, st - we AS late_by_ms
FROM w WHERE we <= st
