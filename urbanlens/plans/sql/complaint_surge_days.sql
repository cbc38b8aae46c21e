WITH r AS (
  SELECT upper(trim(coalesce(complaint_type, ''), E' \t\n\r\x0b\x0c')) AS complaint_type,
         trim(coalesce(created_date, ''), E' \t\n\r\x0b\x0c') AS k
  FROM service_requests),
v AS (
  SELECT complaint_type,
         CASE WHEN regexp_full_match(k, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]')
              THEN try_strptime(regexp_replace(upper(k), '\s+', ' ', 'g'), '%m/%d/%Y %I:%M:%S %p')::DATE END AS day
  FROM r),
c AS (SELECT complaint_type, day, count(*) AS n FROM v WHERE year(day) BETWEEN 2009 AND 2017 GROUP BY ALL),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM c), (SELECT max(day) FROM c), INTERVAL 1 DAY))::DATE AS day),
dense AS (
  SELECT t.complaint_type, d.day, coalesce(c.n, 0) AS n
  FROM days d CROSS JOIN (SELECT DISTINCT complaint_type FROM c) t LEFT JOIN c USING (complaint_type, day)),
q AS (
  SELECT complaint_type, day, n, quantile_cont(n, 0.25) OVER w AS q1, quantile_cont(n, 0.75) OVER w AS q3, count(*) OVER w AS days
  FROM dense WINDOW w AS (PARTITION BY complaint_type ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT complaint_type, day, n, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q WHERE days = 28 AND n > q3 + 1.5 * (q3 - q1)
