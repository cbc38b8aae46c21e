SELECT 'facility_type' AS column_name, v AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'FACILITY_TYPE' ELSE 'None' END AS semantic_type, validity, n
FROM (SELECT v, bt, n, CASE WHEN bt <> 'TEXT' THEN 'INVALID' WHEN v = '' OR v IN ('N/A') THEN 'NULL'
                          WHEN upper(v) IN ('DSNY GARAGE', 'PRECINCT', 'SCHOOL', 'SCHOOL DISTRICT') THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(facility_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, CAST(count(*) AS BIGINT) AS n FROM service_requests GROUP BY 1) a) b) t
UNION ALL
SELECT 'vehicle_type' AS column_name, v AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'VEHICLE_TYPE' ELSE 'None' END AS semantic_type, validity, n
FROM (SELECT v, bt, n, CASE WHEN bt <> 'TEXT' THEN 'INVALID' WHEN v = '' OR v IN ('N/A') THEN 'NULL'
                          WHEN upper(v) IN ('AMBULETTE / PARATRANSIT', 'CAR SERVICE', 'COMMUTER VAN', 'GREEN TAXI') THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(vehicle_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, CAST(count(*) AS BIGINT) AS n FROM service_requests GROUP BY 1) a) b) t
UNION ALL
SELECT 'taxi_pickup_location' AS column_name, v AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'TAXI_PICKUP_LOC' ELSE 'None' END AS semantic_type, validity, n
FROM (SELECT v, bt, n, CASE WHEN bt <> 'TEXT' THEN 'INVALID' WHEN v = '' OR v IN ('N/A') THEN 'NULL'
                          WHEN upper(v) IN ('GRAND CENTRAL STATION', 'INTERSECTION', 'JFK AIRPORT', 'LA GUARDIA AIRPORT', 'NEW YORK-PENN STATION', 'OTHER', 'PORT AUTHORITY BUS TERMINAL') THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(taxi_pickup_location, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, CAST(count(*) AS BIGINT) AS n FROM service_requests GROUP BY 1) a) b) t
UNION ALL
SELECT 'road_ramp' AS column_name, v AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'ROAD_MAP' ELSE 'None' END AS semantic_type, validity, n
FROM (SELECT v, bt, n, CASE WHEN bt <> 'TEXT' THEN 'INVALID' WHEN v = '' OR v IN ('N/A') THEN 'NULL'
                          WHEN upper(v) IN ('RAMP', 'ROADWAY') THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(road_ramp, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, CAST(count(*) AS BIGINT) AS n FROM service_requests GROUP BY 1) a) b) t
UNION ALL
SELECT 'ferry_direction' AS column_name, v AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'FERRY_DIRECTION' ELSE 'None' END AS semantic_type, validity, n
FROM (SELECT v, bt, n, CASE WHEN bt <> 'TEXT' THEN 'INVALID' WHEN v = '' OR v IN ('N/A') THEN 'NULL'
                          WHEN upper(v) IN ('MANHATTAN BOUND', 'STATEN ISLAND BOUND') THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(ferry_direction, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, CAST(count(*) AS BIGINT) AS n FROM service_requests GROUP BY 1) a) b) t
