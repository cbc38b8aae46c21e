WITH series AS (
  SELECT year, borough, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS n
  FROM (SELECT trim(coalesce(substring(coalesce(created_date, ''), 7, 4), ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS year, upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS borough,
               ((upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'HOMELESS PERSON ASSISTANCE') AND upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) <> 'UNSPECIFIED') AS hit FROM service_requests) a
  GROUP BY year, borough
), side AS (
  SELECT * FROM (SELECT trim(coalesce(year, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS year, upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS borough, (CASE WHEN regexp_matches(trim(coalesce(median_rent, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(coalesce(median_rent, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END) AS measure FROM borough_rent) r
  WHERE measure IS NOT NULL
), joined AS (
  SELECT s.year, s.borough, s.n, r.measure FROM series s JOIN side r ON s.year = r.year AND s.borough = r.borough
)
SELECT year, borough, n, measure FROM joined ORDER BY year, borough
