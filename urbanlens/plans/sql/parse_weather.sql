SELECT day, temperature FROM (
  SELECT (CASE WHEN regexp_matches(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[0-9]{8}$') AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 5, 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 4) AS INTEGER) >= 1 AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 2) AS INTEGER) >= 1 AND CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 2) AS INTEGER) <= day(last_day(make_date(CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 4) AS INTEGER), CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 5, 2) AS INTEGER), 1))) THEN make_date(CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 4) AS INTEGER), CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 5, 2) AS INTEGER), CAST(substring(trim(coalesce(reading_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 2) AS INTEGER)) END) AS day, (CASE WHEN regexp_matches(trim(coalesce(mean_temp, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(coalesce(mean_temp, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS temperature FROM weather_daily) t
WHERE day IS NOT NULL AND temperature IS NOT NULL
