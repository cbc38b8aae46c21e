SELECT status, n, 100.0 * n / sum(n) OVER () AS percent
FROM (SELECT status, CAST(count(*) AS BIGINT) AS n FROM (SELECT trim(coalesce(status, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS status FROM service_requests) a GROUP BY ALL) t
ORDER BY n DESC, status
