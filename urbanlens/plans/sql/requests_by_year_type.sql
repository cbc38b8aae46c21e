SELECT year, complaint_type, CAST(count(*) AS BIGINT) AS n
FROM (SELECT (CASE WHEN length(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 22 THEN substring(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 4) END) AS year, coalesce(complaint_type, '') AS complaint_type FROM service_requests) t
GROUP BY ALL
ORDER BY n DESC, year, complaint_type
