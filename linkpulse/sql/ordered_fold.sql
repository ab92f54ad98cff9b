-- uses: _records, _checked, _decoded, _ev
, w AS (
  SELECT key, rk, (t // 10000) * 10000 AS ws, CASE WHEN status = 'DOWN' THEN 1 ELSE -1 END AS s FROM ev
), p AS (
  SELECT *, sum(s) OVER (PARTITION BY key, ws ORDER BY rk) AS level FROM w
)
SELECT key, ws AS window_start_ms, ws + 10000 AS window_end_ms,
       regexp_replace(regexp_replace(string_agg(CASE WHEN s = 1 THEN 'D' ELSE 'U' END, '' ORDER BY rk),
                                     'D+', 'D', 'g'), 'U+', 'U', 'g') AS trail,
       arg_max(level, rk) - least(0, min(level)) AS pressure
FROM p GROUP BY key, ws
HAVING ws + 10000 <= (SELECT max(t) FROM ev)
