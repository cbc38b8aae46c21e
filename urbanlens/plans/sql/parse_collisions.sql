SELECT collision_id, (CASE WHEN regexp_matches(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(trim(coalesce(crash_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) AS day, upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS borough, trim(coalesce(zip_code, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS zip FROM collisions
