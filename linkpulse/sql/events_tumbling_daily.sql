-- uses: _events_ev
, w AS (
  SELECT e.*, (t // 86400000) * 86400000 AS ws, (t // 86400000) * 86400000 + 86400000 AS we FROM events_ev e
), l AS (
  SELECT *, lag(status) OVER (PARTITION BY key, ws ORDER BY rk) AS prev FROM w
)
SELECT key, ws AS window_start_ms, we AS window_end_ms,
       (list(name ORDER BY rk))[-1] AS name,
       string_agg(coalesce(code, ''), '' ORDER BY rk) AS codes,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'DOWN') AS up_count,
       count(*) FILTER (WHERE status = 'DOWN') AS down_count,
       count(*) FILTER (WHERE prev IS NOT NULL AND status IS DISTINCT FROM prev) AS toggle_count,
       (list(status ORDER BY rk))[-1] AS status
FROM l GROUP BY key, ws, we
HAVING we <= (SELECT max(t) FROM events_ev)
