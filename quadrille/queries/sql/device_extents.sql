SELECT device_id, count(*) AS n_points, min([x, y])[1] AS west_x, min([x, y])[2] AS west_y,
       max([x, y])[1] AS east_x, max([x, y])[2] AS east_y, min(y) AS ymin, max(y) AS ymax
FROM points WHERE device_id IS NOT NULL GROUP BY device_id
