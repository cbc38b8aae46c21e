WITH filled AS (SELECT coalesce(unique_key, '') AS unique_key, coalesce(created_date, '') AS created_date, coalesce(closed_date, '') AS closed_date, coalesce(agency, '') AS agency, coalesce(agency_name, '') AS agency_name, coalesce(complaint_type, '') AS complaint_type, coalesce(descriptor, '') AS descriptor, coalesce(location_type, '') AS location_type, coalesce(incident_zip, '') AS incident_zip, coalesce(incident_address, '') AS incident_address, coalesce(street_name, '') AS street_name, coalesce(cross_street_1, '') AS cross_street_1, coalesce(cross_street_2, '') AS cross_street_2, coalesce(intersection_street_1, '') AS intersection_street_1, coalesce(intersection_street_2, '') AS intersection_street_2, coalesce(address_type, '') AS address_type, coalesce(city, '') AS city, coalesce(landmark, '') AS landmark, coalesce(facility_type, '') AS facility_type, coalesce(status, '') AS status, coalesce(due_date, '') AS due_date, coalesce(resolution_action_date, '') AS resolution_action_date, coalesce(community_board, '') AS community_board, coalesce(borough, '') AS borough, coalesce(state_plane_x, '') AS state_plane_x, coalesce(state_plane_y, '') AS state_plane_y, coalesce(park_facility_name, '') AS park_facility_name, coalesce(park_borough, '') AS park_borough, coalesce(school_name, '') AS school_name, coalesce(school_number, '') AS school_number, coalesce(school_region, '') AS school_region, coalesce(school_code, '') AS school_code, coalesce(school_phone_number, '') AS school_phone_number, coalesce(school_address, '') AS school_address, coalesce(school_city, '') AS school_city, coalesce(school_state, '') AS school_state, coalesce(school_zip, '') AS school_zip, coalesce(school_not_found, '') AS school_not_found, coalesce(school_or_citywide_complaint, '') AS school_or_citywide_complaint, coalesce(vehicle_type, '') AS vehicle_type, coalesce(taxi_company_borough, '') AS taxi_company_borough, coalesce(taxi_pickup_location, '') AS taxi_pickup_location, coalesce(bridge_highway_name, '') AS bridge_highway_name, coalesce(bridge_highway_direction, '') AS bridge_highway_direction, coalesce(road_ramp, '') AS road_ramp, coalesce(bridge_highway_segment, '') AS bridge_highway_segment, coalesce(garage_lot_name, '') AS garage_lot_name, coalesce(ferry_direction, '') AS ferry_direction, coalesce(ferry_terminal_name, '') AS ferry_terminal_name, coalesce(latitude, '') AS latitude, coalesce(longitude, '') AS longitude, coalesce(location, '') AS location FROM service_requests),
rows AS (SELECT unique_key, count(*) AS c FROM filled GROUP BY ALL)
SELECT unique_key, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       CASE WHEN count(*) > 1 THEN 'conflict' WHEN sum(c) > 1 THEN 'repeat' ELSE 'single' END AS kind
FROM (SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, location_type, incident_zip, incident_address, street_name, cross_street_1, cross_street_2, intersection_street_1, intersection_street_2, address_type, city, landmark, facility_type, status, due_date, resolution_action_date, community_board, borough, state_plane_x, state_plane_y, park_facility_name, park_borough, school_name, school_number, school_region, school_code, school_phone_number, school_address, school_city, school_state, school_zip, school_not_found, school_or_citywide_complaint, vehicle_type, taxi_company_borough, taxi_pickup_location, bridge_highway_name, bridge_highway_direction, road_ramp, bridge_highway_segment, garage_lot_name, ferry_direction, ferry_terminal_name, latitude, longitude, location, count(*) AS c FROM filled GROUP BY ALL) r
GROUP BY unique_key
