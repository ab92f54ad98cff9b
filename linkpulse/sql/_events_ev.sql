SELECT CAST(user_id AS VARCHAR) AS key, t,
       CASE WHEN event_type = 'error' THEN 'DOWN' ELSE 'UP' END AS status,
       coalesce(substr(event_type, 1, 1), '') AS code,
       'link-' || CAST(user_id AS VARCHAR) AS name,
       '10.0.' || CAST(user_id // 256 AS VARCHAR) || '.' || CAST(user_id % 256 AS VARCHAR) AS ip,
       row_number() OVER (ORDER BY event_id NULLS FIRST, t NULLS FIRST, event_type NULLS FIRST,
                                   value NULLS FIRST, props NULLS FIRST) AS rk
FROM (SELECT DISTINCT *, epoch_us(ts) // 1000 AS t FROM events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL)
