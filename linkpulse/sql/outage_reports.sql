-- uses: _polls_usable
, l AS (SELECT *, lag(status) OVER (PARTITION BY link_name ORDER BY poll_ts, poll_id) AS prev FROM polls_usable)
SELECT poll_id, link_name, ip, poll_ts, status, code, bias
FROM l WHERE status = 'DOWN' OR (status = 'UP' AND prev = 'DOWN')
