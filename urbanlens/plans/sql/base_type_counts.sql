WITH cells AS (
  SELECT 'unique_key' AS column_name, trim(coalesce(unique_key, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'created_date' AS column_name, trim(coalesce(created_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'closed_date' AS column_name, trim(coalesce(closed_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'agency' AS column_name, trim(coalesce(agency, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'agency_name' AS column_name, trim(coalesce(agency_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'complaint_type' AS column_name, trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'descriptor' AS column_name, trim(coalesce(descriptor, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'location_type' AS column_name, trim(coalesce(location_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'incident_zip' AS column_name, trim(coalesce(incident_zip, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'incident_address' AS column_name, trim(coalesce(incident_address, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'street_name' AS column_name, trim(coalesce(street_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'cross_street_1' AS column_name, trim(coalesce(cross_street_1, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'cross_street_2' AS column_name, trim(coalesce(cross_street_2, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'intersection_street_1' AS column_name, trim(coalesce(intersection_street_1, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'intersection_street_2' AS column_name, trim(coalesce(intersection_street_2, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'address_type' AS column_name, trim(coalesce(address_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'city' AS column_name, trim(coalesce(city, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'landmark' AS column_name, trim(coalesce(landmark, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'facility_type' AS column_name, trim(coalesce(facility_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'status' AS column_name, trim(coalesce(status, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'due_date' AS column_name, trim(coalesce(due_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'resolution_action_date' AS column_name, trim(coalesce(resolution_action_date, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'community_board' AS column_name, trim(coalesce(community_board, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'borough' AS column_name, trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'state_plane_x' AS column_name, trim(coalesce(state_plane_x, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'state_plane_y' AS column_name, trim(coalesce(state_plane_y, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'park_facility_name' AS column_name, trim(coalesce(park_facility_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'park_borough' AS column_name, trim(coalesce(park_borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_name' AS column_name, trim(coalesce(school_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_number' AS column_name, trim(coalesce(school_number, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_region' AS column_name, trim(coalesce(school_region, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_code' AS column_name, trim(coalesce(school_code, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_phone_number' AS column_name, trim(coalesce(school_phone_number, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_address' AS column_name, trim(coalesce(school_address, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_city' AS column_name, trim(coalesce(school_city, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_state' AS column_name, trim(coalesce(school_state, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_zip' AS column_name, trim(coalesce(school_zip, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_not_found' AS column_name, trim(coalesce(school_not_found, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'school_or_citywide_complaint' AS column_name, trim(coalesce(school_or_citywide_complaint, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'vehicle_type' AS column_name, trim(coalesce(vehicle_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'taxi_company_borough' AS column_name, trim(coalesce(taxi_company_borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'taxi_pickup_location' AS column_name, trim(coalesce(taxi_pickup_location, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'bridge_highway_name' AS column_name, trim(coalesce(bridge_highway_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'bridge_highway_direction' AS column_name, trim(coalesce(bridge_highway_direction, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'road_ramp' AS column_name, trim(coalesce(road_ramp, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'bridge_highway_segment' AS column_name, trim(coalesce(bridge_highway_segment, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'garage_lot_name' AS column_name, trim(coalesce(garage_lot_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'ferry_direction' AS column_name, trim(coalesce(ferry_direction, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'ferry_terminal_name' AS column_name, trim(coalesce(ferry_terminal_name, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'latitude' AS column_name, trim(coalesce(latitude, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'longitude' AS column_name, trim(coalesce(longitude, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests UNION ALL
  SELECT 'location' AS column_name, trim(coalesce(location, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM service_requests
)
SELECT column_name, base_type, CAST(count(*) AS BIGINT) AS n
FROM (SELECT column_name, (CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN 'INT' WHEN regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(v, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'DECIMAL' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), 1))) THEN make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) END) IS NOT NULL THEN 'DATE' WHEN (CASE WHEN regexp_matches(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$') AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) >= 1 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER) <= day(last_day(make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), 1))) AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) <= 59 THEN CAST((make_date(CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 3) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 1) AS INTEGER), CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 2) AS INTEGER)) - DATE '1970-01-01') AS BIGINT) * 86400 + (((CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 4) AS INTEGER)) % 12) + CASE WHEN upper(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 7)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 5) AS INTEGER) * 60 + CAST(regexp_extract(v, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ \t\n\r\x0B\f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[ \t\n\r\x0B\f]+([AaPp][Mm])$', 6) AS INTEGER) END) IS NOT NULL THEN 'DATETIME' ELSE 'TEXT' END) AS base_type FROM cells) t
GROUP BY ALL
