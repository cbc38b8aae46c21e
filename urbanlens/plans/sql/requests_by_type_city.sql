SELECT complaint_type, city, CAST(count(*) AS BIGINT) AS n
FROM (SELECT coalesce(complaint_type, '') AS complaint_type, coalesce(city, '') AS city FROM service_requests) t
GROUP BY ALL
ORDER BY n DESC, complaint_type, city
