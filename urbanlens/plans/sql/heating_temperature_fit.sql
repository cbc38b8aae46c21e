WITH series AS (
  SELECT day, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS n
  FROM (SELECT (CASE WHEN regexp_matches(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(trim(coalesce(substring(coalesce(created_date, ''), 1, 10), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) AS day, (upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) IN ('HEATING', 'HEAT/HOT WATER')) AS hit FROM service_requests) a
  WHERE day IS NOT NULL GROUP BY day
), weather AS (
  SELECT * FROM (SELECT (CASE WHEN regexp_matches(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[0-9]{8}$') AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 5, 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 4) AS INTEGER) >= 1 AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 2) AS INTEGER) >= 1 AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 2) AS INTEGER) <= day(last_day(make_date(CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 4) AS INTEGER), CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 5, 2) AS INTEGER), 1))) THEN make_date(CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 4) AS INTEGER), CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 5, 2) AS INTEGER), CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 2) AS INTEGER)) END) AS day, (CASE WHEN regexp_matches(trim(coalesce(mean_temp, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(coalesce(mean_temp, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS temperature FROM weather_daily) w
  WHERE day IS NOT NULL AND temperature IS NOT NULL
), fences AS (
  SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM series
), joined AS (
  SELECT s.day, s.n, w.temperature FROM series s JOIN weather w ON s.day = w.day
)
SELECT CASE WHEN var_pop(temperature) > 0 THEN regr_slope(n, temperature) END AS slope,
       CASE WHEN var_pop(temperature) > 0 THEN regr_intercept(n, temperature) END AS intercept,
       CAST(count(*) AS BIGINT) AS rows
FROM joined
