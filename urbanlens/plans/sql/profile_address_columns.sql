SELECT 'incident_address' AS column_name, regexp_replace(v, '[ \t\n\r\x0B\f]+', ' ', 'g') AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'ADDRESS' ELSE 'NONE' END AS semantic_type, validity, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT v, bt, n, CASE WHEN NOT (bt = 'TEXT') THEN 'INVALID' WHEN v = '' OR upper(v) IN ('UNSPECIFIED', 'NA', 'N/A', 'N?A', 'NA/') THEN 'NULL'
                          WHEN EXISTS (SELECT 1 FROM value_lists e WHERE e.list_name = 'street_name' AND e.entry <> '' AND contains(upper(v), e.entry)) THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(incident_address, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, count(*) AS n FROM service_requests GROUP BY 1) a) b) t
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'school_address' AS column_name, v AS value, bt AS base_type,
       CASE WHEN validity IN ('VALID', 'NULL') THEN 'ADDRESS' ELSE 'NONE' END AS semantic_type, validity, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT v, bt, n, CASE WHEN NOT (bt = 'TEXT') THEN 'INVALID' WHEN v = '' OR upper(v) IN ('UNSPECIFIED', 'NA', 'N/A', 'N?A', 'NA/') THEN 'NULL'
                          WHEN EXISTS (SELECT 1 FROM value_lists e WHERE e.list_name = 'street_name' AND e.entry <> '' AND contains(upper(v), e.entry)) THEN 'VALID' ELSE 'INVALID' END AS validity
      FROM (SELECT v, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS bt, n FROM (SELECT trim(coalesce(school_address, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v, count(*) AS n FROM service_requests GROUP BY 1) a) b) t
GROUP BY 1, 2, 3, 4, 5
