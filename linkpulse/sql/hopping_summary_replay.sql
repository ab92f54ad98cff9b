-- uses: _records, _checked, _decoded, _ev
, s AS (
  SELECT e.*, max(t) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st FROM ev e
), w AS (
  SELECT s.*, k * 5000 AS ws, k * 5000 + 10000 AS we
  FROM s, LATERAL (SELECT unnest(range(greatest(0, (s.t - 10000) // 5000 + 1), s.t // 5000 + 1)) AS k)
), l AS (
  SELECT *, lag(status) OVER (PARTITION BY key, ws ORDER BY rk) AS prev FROM w WHERE we > st
)
SELECT key, ws AS window_start_ms, we AS window_end_ms,
       (list(name ORDER BY rk))[-1] AS name,
       string_agg(coalesce(code, ''), '' ORDER BY rk) AS codes,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'DOWN') AS up_count,
       count(*) FILTER (WHERE status = 'DOWN') AS down_count,
       count(*) FILTER (WHERE prev IS NOT NULL AND status IS DISTINCT FROM prev) AS toggle_count,
       (list(status ORDER BY rk))[-1] AS status
FROM l GROUP BY key, ws, we
HAVING we <= (SELECT max(t) FROM ev)
