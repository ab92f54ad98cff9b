-- uses: _records, _checked, _decoded, _ev
, g AS (
  SELECT *, sum(CASE WHEN status = 'DOWN' THEN 0 ELSE 1 END)
              OVER (PARTITION BY key ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nd
  FROM ev
), ep AS (
  SELECT key, arg_min(ts, rk) FILTER (WHERE status = 'DOWN') AS start_ts,
         max(ts) FILTER (WHERE status = 'UP') AS recovery_ts
  FROM (SELECT *, CASE WHEN status = 'DOWN' THEN nd ELSE nd - 1 END AS run FROM g)
  GROUP BY key, run HAVING count(*) FILTER (WHERE status = 'DOWN') > 0
), r AS (
  SELECT key, CASE WHEN recovery_ts >= start_ts THEN epoch_ms(recovery_ts) - epoch_ms(start_ts) END AS rep FROM ep
)
SELECT key, count(*) AS episodes, count(rep) AS recovered, avg(rep) AS mttr_ms, max(rep) AS max_repair_ms
FROM r GROUP BY key
