-- uses: _events_ev
, wins AS (
  SELECT DISTINCT key, greatest(t - 86400000, 0) AS ws FROM events_ev
  UNION
  SELECT DISTINCT key, t + 1 AS ws FROM events_ev
), m AS (
  SELECT w.key, w.ws, w.ws + 86400000 AS we, e.* EXCLUDE (key)
  FROM wins w JOIN events_ev e ON e.key = w.key AND e.t BETWEEN w.ws AND w.ws + 86400000
), a AS (
  SELECT key, ws, we,
         (list(name ORDER BY rk))[-1] AS name, (list(ip ORDER BY rk))[-1] AS ip,
         string_agg(coalesce(code, ''), '' ORDER BY rk) AS codes,
         (list(status ORDER BY rk))[-1] AS status,
         max(rk) FILTER (WHERE status IS DISTINCT FROM 'DOWN') AS last_up,
         list(rk) AS rks
  FROM m GROUP BY key, ws, we
)
SELECT key, ws AS window_start_ms, we AS window_end_ms, name, ip,
       CAST(len(list_filter(rks, lambda x: last_up IS NULL OR x > last_up)) AS BIGINT) AS down_count,
       codes, status
FROM a
WHERE we + 0 <= (SELECT max(t) FROM events_ev)
  AND len(list_filter(rks, lambda x: last_up IS NULL OR x > last_up)) >= 2
