SELECT unique_key,
       make_date(1970,1,1) + CAST(floor(s / 86400) AS INTEGER) AS day,
       (CASE WHEN length(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 22 THEN substring(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 7, 4) END) AS year,
       (CASE WHEN length(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 22 THEN substring(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 12, 2) || substring(trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 21, 2) END) AS hour_label,
       CAST(CAST(floor(s / 3600) AS BIGINT) % 24 AS INTEGER) AS hour,
       CASE WHEN s IS NOT NULL THEN dayname(make_date(1970,1,1) + CAST(floor(s / 86400) AS INTEGER)) END AS weekday,
       CAST(isodow(make_date(1970,1,1) + CAST(floor(s / 86400) AS INTEGER)) AS INTEGER) AS weekday_index,
       CASE WHEN s IS NOT NULL THEN substring(dayname(make_date(1970,1,1) + CAST(floor(s / 86400) AS INTEGER)), 1, 2) END AS weekday_short
FROM (SELECT *, (CASE WHEN regexp_matches(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) AS s FROM service_requests) t
