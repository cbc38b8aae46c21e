WITH keyed AS (
  SELECT (CASE WHEN regexp_matches(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) AS day, upper(trim(coalesce(incident_zip, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS zip, contains(upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))), 'NOISE - VEHICLE') AS hit FROM service_requests
), series AS (
  SELECT day, zip, CAST(CASE WHEN (CASE WHEN zip = '' OR zip = 'Unspecified' THEN NULL ELSE coalesce((CASE WHEN regexp_matches(zip, '^[+-]?[0-9]+$') THEN zip WHEN regexp_matches(zip, '^-?[0-9+]{5}(-[0-9+]{4})?$') THEN split_part(zip, '-', 1) END) IN (SELECT zip FROM zip_codes), FALSE) END) THEN sum(CASE WHEN hit THEN 1 ELSE 0 END) ELSE 0 END AS BIGINT) AS n
  FROM keyed WHERE day IS NOT NULL GROUP BY day, zip
), side AS (
  SELECT day, zip, CAST(count(*) AS BIGINT) AS collisions
  FROM (SELECT (CASE WHEN regexp_matches(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) AS day, trim(coalesce(zip_code, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS zip FROM collisions) c
  WHERE day IS NOT NULL AND (CASE WHEN zip = '' OR zip = 'Unspecified' THEN NULL ELSE coalesce((CASE WHEN regexp_matches(zip, '^[+-]?[0-9]+$') THEN zip WHEN regexp_matches(zip, '^-?[0-9+]{5}(-[0-9+]{4})?$') THEN split_part(zip, '-', 1) END) IN (SELECT zip FROM zip_codes), FALSE) END) GROUP BY day, zip
), fences AS (
  SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM series
), joined AS (
  SELECT s.day, s.zip, s.n, c.collisions, CASE WHEN n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1) THEN 'unexpected' ELSE 'expected' END AS status FROM series s JOIN side c ON s.day = c.day AND s.zip = c.zip, fences
)
SELECT CASE WHEN var_pop(collisions) > 0 THEN regr_slope(n, collisions) END AS slope,
       CASE WHEN var_pop(collisions) > 0 THEN regr_intercept(n, collisions) END AS intercept,
       CAST(count(*) AS BIGINT) AS rows
FROM joined
