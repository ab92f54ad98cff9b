-- uses: _records, _checked, _decoded, _ev
, b AS (
  SELECT *, lag(t) OVER (PARTITION BY key ORDER BY t, rk) AS before FROM ev
), s AS (
  SELECT *, sum(CASE WHEN t - before <= 10000 THEN 0 ELSE 1 END)
              OVER (PARTITION BY key ORDER BY t, rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM b
), l AS (
  SELECT *, lag(status) OVER (PARTITION BY key, session ORDER BY rk) AS prev FROM s
)
SELECT key, min(t) AS window_start_ms, max(t) AS window_end_ms,
       (list(name ORDER BY rk))[-1] AS name,
       string_agg(coalesce(code, ''), '' ORDER BY rk) AS codes,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'DOWN') AS up_count,
       count(*) FILTER (WHERE status = 'DOWN') AS down_count,
       count(*) FILTER (WHERE prev IS NOT NULL AND status IS DISTINCT FROM prev) AS toggle_count,
       (list(status ORDER BY rk))[-1] AS status
FROM l GROUP BY key, session
HAVING max(t) + 10000 < (SELECT max(t) FROM ev)
