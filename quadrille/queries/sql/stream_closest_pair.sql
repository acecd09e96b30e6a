-- No closest pair is farther apart than two locations that follow each other in sort order.
WITH members AS (SELECT DISTINCT district, x, y FROM district_points),
bounds AS (
    SELECT district, min(sqrt(dx * dx + dy * dy)) * 1.001 AS bound
    FROM (
        SELECT district, x - lag(x) OVER sorted AS dx, y - lag(y) OVER sorted AS dy
        FROM members WINDOW sorted AS (PARTITION BY district ORDER BY x, y)
    )
    GROUP BY district
),
strips AS (SELECT *, floor(x / bound) AS strip FROM members JOIN bounds USING (district))
SELECT a.district, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM (SELECT *, unnest([strip, strip + 1]) AS reached FROM strips) a
JOIN strips b ON a.district = b.district AND reached = b.strip AND (a.x < b.x OR a.x = b.x AND a.y < b.y)
QUALIFY row_number() OVER (PARTITION BY a.district ORDER BY dist, x1, y1, x2, y2) = 1
