SELECT * FROM (SELECT DISTINCT ON (poll_id) * FROM link_polls)
WHERE poll_ts IS NOT NULL AND status IN ('UP', 'DOWN')
