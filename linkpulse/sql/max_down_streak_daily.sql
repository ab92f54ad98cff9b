-- uses: _records, _checked, _decoded, _ev
, d AS (SELECT *, CAST(ts AS DATE) AS report_day FROM ev), g AS (
  SELECT *, sum(CASE WHEN status = 'DOWN' THEN 0 ELSE 1 END)
              OVER (PARTITION BY key, report_day ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nd
  FROM d
), runs AS (
  SELECT key, report_day, nd, count(*) FILTER (WHERE status = 'DOWN') AS n, count(*) AS c
  FROM g GROUP BY key, report_day, nd
)
SELECT key, report_day, CAST(sum(c) AS BIGINT) AS reports, CAST(max(n) AS BIGINT) AS max_down_streak
FROM runs GROUP BY key, report_day
