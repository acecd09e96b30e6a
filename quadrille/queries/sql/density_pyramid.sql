SELECT cell_side, floor(x / cell_side)::BIGINT AS cell_x, floor(y / cell_side)::BIGINT AS cell_y,
       count(*) AS n_points, count(DISTINCT device_id) AS n_devices
FROM (SELECT *, unnest([100, 1000, 10000, 100000]) AS cell_side FROM points)
WHERE abs(x) <= 1e15 AND abs(y) <= 1e15 GROUP BY ALL
