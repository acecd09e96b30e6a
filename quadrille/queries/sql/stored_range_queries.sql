SELECT query_name, point_id, x, y
FROM points JOIN (
    VALUES ('block', -100, -100, 150, 100), ('town', -400500, 249500, -399500, 250500),
           ('region', -400000, -200, 150, 600000)
) AS asked(query_name, xmin, ymin, xmax, ymax) ON xmin < x AND x < xmax AND ymin < y AND y < ymax
