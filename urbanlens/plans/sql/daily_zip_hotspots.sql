SELECT day, zip, complaint_type, CAST(count(*) AS BIGINT) AS n
FROM (SELECT trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS day, coalesce(incident_zip, '') AS zip, coalesce(complaint_type, '') AS complaint_type
      FROM service_requests
      WHERE coalesce(incident_zip, '') <> '' AND NOT contains(coalesce(complaint_type, ''), 'HEAT')) t
GROUP BY ALL
ORDER BY n DESC, day, zip, complaint_type
LIMIT 500
