SELECT wid, n_windows, coalesce(sum(n), 0)::BIGINT AS n_points, count(DISTINCT device_id) AS n_devices
FROM (SELECT wid, count(*) AS n_windows FROM windows GROUP BY wid)
LEFT JOIN (
    SELECT DISTINCT wid, x, y, device_id, n
    FROM (SELECT x, y, device_id, count(*) AS n FROM points GROUP BY ALL)
    JOIN windows ON xmin < x AND x < xmax AND ymin < y AND y < ymax
) USING (wid)
GROUP BY wid, n_windows
