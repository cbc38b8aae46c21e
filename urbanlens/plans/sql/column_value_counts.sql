SELECT 'complaint_type' AS column_name, value, CAST(count(*) AS BIGINT) AS n
FROM (SELECT trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS value FROM service_requests) t
GROUP BY ALL
ORDER BY n, value
