-- uses: _records, _checked, _decoded, _ev
, g AS (
  SELECT *, sum(CASE WHEN status = 'DOWN' THEN 0 ELSE 1 END)
              OVER (PARTITION BY key ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nd
  FROM ev
), r AS (
  SELECT *, CASE WHEN status = 'DOWN' THEN nd ELSE nd - 1 END AS run FROM g
), d AS (
  SELECT key, arg_min(ts, rk) FILTER (WHERE status = 'DOWN') AS s, max(ts) FILTER (WHERE status = 'UP') AS e
  FROM r GROUP BY key, run
), h AS (
  SELECT key, s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MILLISECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM d WHERE e > s
), instants AS (
  SELECT DISTINCT hour_start, greatest(s, hour_start) AS moment FROM h
), n AS (
  SELECT i.hour_start, i.moment, count(DISTINCT h.key) AS links
  FROM instants i JOIN h ON h.hour_start = i.hour_start AND h.s <= i.moment AND h.e > i.moment
  GROUP BY i.hour_start, i.moment
), k AS (
  SELECT hour_start, count(DISTINCT key) AS links_down FROM h GROUP BY hour_start
)
SELECT hour_start, any_value(links_down) AS links_down, max(links) AS peak_links,
       arg_min(moment, row(-links, moment)) AS peak_start
FROM n JOIN k USING (hour_start) GROUP BY hour_start
