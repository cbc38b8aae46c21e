SELECT CAST(y AS INTEGER) AS year, borough, measure FROM (
  SELECT trim(coalesce(year, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS y, upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS borough, (CASE WHEN regexp_matches(trim(coalesce(median_rent, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(coalesce(median_rent, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS measure FROM borough_rent) t
WHERE regexp_matches(y, '^[+-]?[0-9]+$') AND measure IS NOT NULL
