WITH r AS (
  SELECT trim(coalesce(agency, ''), E' \t\n\r\x0b\x0c') AS agency,
         trim(coalesce(created_date, ''), E' \t\n\r\x0b\x0c') AS k, trim(coalesce(closed_date, ''), E' \t\n\r\x0b\x0c') AS c
  FROM service_requests),
t AS (
  SELECT agency, length(c) AS size,
         CASE WHEN regexp_full_match(k, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]')
              THEN try_strptime(regexp_replace(upper(k), '\s+', ' ', 'g'), '%m/%d/%Y %I:%M:%S %p') END AS created,
         CASE WHEN regexp_full_match(c, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]')
              THEN try_strptime(regexp_replace(upper(c), '\s+', ' ', 'g'), '%m/%d/%Y %I:%M:%S %p') END AS closed
  FROM r),
v AS (
  SELECT agency, created::DATE AS created,
         greatest(CASE WHEN size = 22 AND year(closed) BETWEEN 2009 AND 2017 THEN closed::DATE END,
                  CASE WHEN size = 22 AND year(closed) BETWEEN 2009 AND 2017 THEN created::DATE END) AS closed
  FROM t WHERE year(created) BETWEEN 2009 AND 2017),
days AS (SELECT unnest(generate_series((SELECT min(created) FROM v), (SELECT max(created) FROM v), INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT day, agency FROM days CROSS JOIN (SELECT DISTINCT agency FROM v)),
o AS (SELECT created AS day, agency, count(*) AS n FROM v GROUP BY ALL),
c AS (SELECT closed AS day, agency, count(*) AS n FROM v GROUP BY ALL)
SELECT day, agency, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed,
       CAST(sum(coalesce(o.n, 0) - coalesce(c.n, 0)) OVER (PARTITION BY agency ORDER BY day) AS BIGINT) AS still_open
FROM grid LEFT JOIN o USING (day, agency) LEFT JOIN c USING (day, agency)
