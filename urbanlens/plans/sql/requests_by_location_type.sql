SELECT location_type, CAST(count(*) AS BIGINT) AS n
FROM (SELECT trim(coalesce(location_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS location_type FROM service_requests) t
GROUP BY ALL
ORDER BY n DESC, location_type
