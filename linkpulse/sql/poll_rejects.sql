SELECT poll_id, link_name, poll_ts, status,
       CASE WHEN poll_ts IS NULL THEN 'null_time' ELSE 'bad_status' END AS reason
FROM (SELECT DISTINCT ON (poll_id) * FROM link_polls)
WHERE poll_ts IS NULL OR status IS NULL OR status NOT IN ('UP', 'DOWN')
