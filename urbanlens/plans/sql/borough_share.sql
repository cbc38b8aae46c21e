SELECT borough, n, 100.0 * n / sum(n) OVER () AS percent
FROM (SELECT borough, CAST(count(*) AS BIGINT) AS n FROM (SELECT trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS borough FROM service_requests) a GROUP BY ALL) t
ORDER BY n DESC, borough
