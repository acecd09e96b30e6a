SELECT point_id, x, y, matched IS NOT NULL AS on_border
FROM points LEFT JOIN (
    SELECT x, y, bool_or(xmin < x AND x < xmax AND ymin < y AND y < ymax) AS matched
    FROM locations JOIN windows ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax GROUP BY x, y
) USING (x, y)
WHERE matched IS NOT TRUE
