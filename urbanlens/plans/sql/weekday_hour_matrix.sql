SELECT weekday_index,
       CAST(sum(CASE WHEN hour = 0 THEN 1 END) AS BIGINT) AS h00,
       CAST(sum(CASE WHEN hour = 1 THEN 1 END) AS BIGINT) AS h01,
       CAST(sum(CASE WHEN hour = 2 THEN 1 END) AS BIGINT) AS h02,
       CAST(sum(CASE WHEN hour = 3 THEN 1 END) AS BIGINT) AS h03,
       CAST(sum(CASE WHEN hour = 4 THEN 1 END) AS BIGINT) AS h04,
       CAST(sum(CASE WHEN hour = 5 THEN 1 END) AS BIGINT) AS h05,
       CAST(sum(CASE WHEN hour = 6 THEN 1 END) AS BIGINT) AS h06,
       CAST(sum(CASE WHEN hour = 7 THEN 1 END) AS BIGINT) AS h07,
       CAST(sum(CASE WHEN hour = 8 THEN 1 END) AS BIGINT) AS h08,
       CAST(sum(CASE WHEN hour = 9 THEN 1 END) AS BIGINT) AS h09,
       CAST(sum(CASE WHEN hour = 10 THEN 1 END) AS BIGINT) AS h10,
       CAST(sum(CASE WHEN hour = 11 THEN 1 END) AS BIGINT) AS h11,
       CAST(sum(CASE WHEN hour = 12 THEN 1 END) AS BIGINT) AS h12,
       CAST(sum(CASE WHEN hour = 13 THEN 1 END) AS BIGINT) AS h13,
       CAST(sum(CASE WHEN hour = 14 THEN 1 END) AS BIGINT) AS h14,
       CAST(sum(CASE WHEN hour = 15 THEN 1 END) AS BIGINT) AS h15,
       CAST(sum(CASE WHEN hour = 16 THEN 1 END) AS BIGINT) AS h16,
       CAST(sum(CASE WHEN hour = 17 THEN 1 END) AS BIGINT) AS h17,
       CAST(sum(CASE WHEN hour = 18 THEN 1 END) AS BIGINT) AS h18,
       CAST(sum(CASE WHEN hour = 19 THEN 1 END) AS BIGINT) AS h19,
       CAST(sum(CASE WHEN hour = 20 THEN 1 END) AS BIGINT) AS h20,
       CAST(sum(CASE WHEN hour = 21 THEN 1 END) AS BIGINT) AS h21,
       CAST(sum(CASE WHEN hour = 22 THEN 1 END) AS BIGINT) AS h22,
       CAST(sum(CASE WHEN hour = 23 THEN 1 END) AS BIGINT) AS h23
FROM (SELECT CAST(isodow(make_date(1970,1,1) + CAST(floor(s / 86400) AS INTEGER)) AS INTEGER) AS weekday_index,
             CAST(CAST(floor(s / 3600) AS BIGINT) % 24 AS INTEGER) AS hour
      FROM (SELECT (CASE WHEN regexp_matches(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(created_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) AS s FROM service_requests) a WHERE s IS NOT NULL) t
GROUP BY weekday_index
ORDER BY weekday_index
