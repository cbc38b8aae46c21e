SELECT hour, CAST(count(*) AS BIGINT) AS n
FROM (SELECT (CASE WHEN length(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 22 THEN substring(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 12, 2) || substring(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 21, 2) END) AS hour FROM service_requests) t
GROUP BY ALL
ORDER BY n DESC, hour
