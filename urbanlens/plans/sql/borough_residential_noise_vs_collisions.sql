WITH series AS (
  SELECT day, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS n
  FROM (SELECT (CASE WHEN regexp_matches(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) AS day, (upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'NOISE - RESIDENTIAL') AS hit FROM service_requests WHERE TRUE AND upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'BROOKLYN') a
  WHERE day IS NOT NULL GROUP BY day
), side AS (
  SELECT day, CAST(count(*) AS BIGINT) AS collisions
  FROM (SELECT (CASE WHEN regexp_matches(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) AS day FROM collisions WHERE TRUE AND upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'BROOKLYN') b
  WHERE day IS NOT NULL GROUP BY day
), fences AS (
  SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM series
), joined AS (
  SELECT s.day, s.n, c.collisions FROM series s JOIN side c ON s.day = c.day
)
SELECT day, n, collisions, CASE WHEN n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1) THEN 'unexpected' ELSE 'expected' END AS status FROM joined, fences ORDER BY day
