SELECT DISTINCT ON (log_partition, log_offset) * FROM link_reports
