SELECT device_id, sign(turn)::INT AS side, count(*) OVER one_side AS n_locations, x, y,
       abs(turn) / sqrt(dx * dx + dy * dy) AS dist
FROM (
    SELECT *, b[1] - a[1] AS dx, b[2] - a[2] AS dy, dx * (y - a[2]) - dy * (x - a[1]) AS turn
    FROM (SELECT DISTINCT device_id, x, y FROM points)
    JOIN (SELECT device_id, min([x, y]) AS a, max([x, y]) AS b FROM points GROUP BY ALL) USING (device_id)
    WHERE a != b
)
WINDOW one_side AS (PARTITION BY device_id, sign(turn))
QUALIFY row_number() OVER (PARTITION BY device_id, sign(turn) ORDER BY abs(turn) DESC, x, y) = 1
