SELECT status, CAST(count(*) AS BIGINT) AS n
FROM (SELECT trim(coalesce(status, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS status FROM service_requests) t
GROUP BY ALL
ORDER BY n DESC, status
