WITH r AS (
  SELECT upper(trim(coalesce(complaint_type, ''), E' \t\n\r\x0b\x0c')) AS complaint_type,
         trim(substr(created_date, 1, 10), E' \t\n\r\x0b\x0c') AS k
  FROM service_requests),
v AS (
  SELECT complaint_type, CASE WHEN regexp_full_match(k, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(k, '%m/%d/%Y')::DATE END AS day
  FROM r),
c AS (SELECT complaint_type, day, count(*) AS n FROM v WHERE day IS NOT NULL GROUP BY ALL),
weather AS (
  SELECT DISTINCT station, try_strptime(trim(reading_date), '%Y%m%d')::DATE AS day, try_cast(trim(mean_temp) AS DOUBLE) AS t
  FROM weather_daily),
m AS (
  SELECT 'temperature' AS measure, day, avg(t) AS value FROM weather
  WHERE day IS NOT NULL AND t IS NOT NULL AND t NOT IN (-9999, 9999.9) GROUP BY day
  UNION ALL
  SELECT 'collisions', try_strptime(trim(crash_date), '%m/%d/%Y')::DATE AS day, count(*)::DOUBLE FROM collisions
  WHERE try_strptime(trim(crash_date), '%m/%d/%Y') IS NOT NULL GROUP BY 2),
pairs AS (
  SELECT t.complaint_type, m.measure, m.day, m.value, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT complaint_type FROM c) t CROSS JOIN m LEFT JOIN c USING (complaint_type, day)
  WHERE m.day IN (SELECT day FROM c))
SELECT complaint_type, measure, count(*) AS days,
       CASE WHEN min(n) < max(n) AND min(value) < max(value) THEN corr(n, value) END AS correlation
FROM pairs GROUP BY complaint_type, measure
