-- uses: _polls_usable
SELECT link_name, date_trunc('hour', poll_ts) AS hour_start, count(*) AS polls,
       count(*) FILTER (WHERE status = 'UP') AS up_polls,
       count(*) FILTER (WHERE status = 'UP') / count(*) AS availability
FROM polls_usable GROUP BY ALL
