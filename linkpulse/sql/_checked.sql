SELECT *,
  CASE
    WHEN payload IS NULL THEN 'null_payload'
    WHEN NOT coalesce(json_type(j) = 'OBJECT'
         AND coalesce(json_type(j, '$.name'), 'NULL') IN ('VARCHAR', 'NULL')
         AND coalesce(json_type(j, '$.ip'), 'NULL') IN ('VARCHAR', 'NULL')
         AND coalesce(json_type(j, '$.code'), 'NULL') IN ('VARCHAR', 'NULL')
         AND coalesce(json_type(j, '$.bias'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'),
         false) THEN 'bad_json'
    WHEN NOT (coalesce(json_type(j, '$.status'), 'NULL') = 'NULL'
              OR (json_type(j, '$.status') = 'VARCHAR' AND j ->> '$.status' IN ('UP', 'DOWN'))) THEN 'bad_status'
    WHEN msg_key IS NULL THEN 'null_key'
    WHEN event_ts IS NULL OR event_ts < TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN 'bad_time'
  END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records)
