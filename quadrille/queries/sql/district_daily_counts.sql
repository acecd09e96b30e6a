SELECT district, seen_at::DATE AS seen_day, count(*) AS n_points, count(DISTINCT point_id) AS n_ids,
       count(DISTINCT device_id) AS n_devices
FROM district_points WHERE seen_at IS NOT NULL GROUP BY ALL
