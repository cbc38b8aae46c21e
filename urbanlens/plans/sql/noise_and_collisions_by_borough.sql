WITH noise AS (
  SELECT upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS borough,
         CAST(sum(CASE WHEN upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'NOISE - RESIDENTIAL' THEN 1 ELSE 0 END) AS BIGINT) AS residential,
         CAST(sum(CASE WHEN upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'NOISE - STREET/SIDEWALK' THEN 1 ELSE 0 END) AS BIGINT) AS street,
         CAST(sum(CASE WHEN upper(trim(coalesce(complaint_type, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'NOISE - VEHICLE' THEN 1 ELSE 0 END) AS BIGINT) AS vehicle
  FROM service_requests GROUP BY 1
), crashes AS (
  SELECT upper(trim(coalesce(borough, ''), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS borough, CAST(count(*) AS BIGINT) AS collisions FROM collisions GROUP BY 1
), joined AS (
  SELECT n.borough, residential, street, vehicle, collisions FROM noise n JOIN crashes c ON n.borough = c.borough
)
SELECT * FROM joined ORDER BY borough
