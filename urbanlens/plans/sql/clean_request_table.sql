WITH filled AS (SELECT DISTINCT coalesce(COLUMNS(*), '') FROM service_requests),
r AS (
  SELECT trim(unique_key, E' \t\n\r\x0b\x0c') AS key, trim(created_date, E' \t\n\r\x0b\x0c') AS k,
         trim(closed_date, E' \t\n\r\x0b\x0c') AS c, upper(trim(complaint_type, E' \t\n\r\x0b\x0c')) AS complaint_type,
         upper(trim(borough, E' \t\n\r\x0b\x0c')) AS borough, trim(incident_zip, E' \t\n\r\x0b\x0c') AS z,
         trim(latitude, E' \t\n\r\x0b\x0c') AS lat, trim(longitude, E' \t\n\r\x0b\x0c') AS lng
  FROM filled),
t AS (
  SELECT *, count(*) OVER (PARTITION BY key) AS versions,
         CASE WHEN regexp_full_match(k, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]')
              THEN try_strptime(regexp_replace(upper(k), '\s+', ' ', 'g'), '%m/%d/%Y %I:%M:%S %p') END AS created,
         CASE WHEN regexp_full_match(c, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]')
              THEN try_strptime(regexp_replace(upper(c), '\s+', ' ', 'g'), '%m/%d/%Y %I:%M:%S %p') END AS closed
  FROM r)
SELECT key AS unique_key, created AS created_at, CASE WHEN year(closed) BETWEEN 2009 AND 2017 THEN closed END AS closed_at,
       CASE WHEN complaint_type NOT IN ('', 'UNSPECIFIED', 'NA', 'N/A', 'N?A', 'NA/') THEN complaint_type END AS complaint_type,
       CASE WHEN borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') THEN borough END AS borough,
       CASE WHEN (regexp_full_match(z, '[+-]?[0-9]+') AND z IN (SELECT zip FROM zip_codes))
              OR (NOT regexp_full_match(z, '[+-]?[0-9]+') AND regexp_full_match(z, '-?[0-9+]{5}(-[0-9+]{4})?')
                  AND split_part(z, '-', 1) IN (SELECT zip FROM zip_codes)) THEN split_part(z, '-', 1) END AS zip,
       CASE WHEN NOT regexp_full_match(lat, '[+-]?[0-9]+') AND try_cast(lat AS DOUBLE) BETWEEN 40.477399 AND 40.917577
            THEN try_cast(lat AS DOUBLE) END AS latitude,
       CASE WHEN NOT regexp_full_match(lng, '[+-]?[0-9]+') AND try_cast(lng AS DOUBLE) BETWEEN -74.259090 AND -73.700272
            THEN try_cast(lng AS DOUBLE) END AS longitude
FROM t
WHERE regexp_full_match(key, '[+-]?[0-9]+') AND versions = 1 AND year(created) BETWEEN 2009 AND 2017
