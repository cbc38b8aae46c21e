SELECT CAST(row_number() OVER (ORDER BY n DESC, complaint_type) AS INTEGER) AS rank, complaint_type, n
FROM (SELECT trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS complaint_type, CAST(count(*) AS BIGINT) AS n FROM service_requests GROUP BY ALL) t
ORDER BY n DESC, complaint_type
LIMIT 10
