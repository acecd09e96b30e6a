SELECT (row_number() OVER (ORDER BY dist, x1, y1, x2, y2))::INT AS pos, *
FROM (
    SELECT a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
    FROM locations a JOIN locations b ON a.x <= b.x WHERE a.x < b.x OR a.y < b.y
    ORDER BY dist, x1, y1, x2, y2 LIMIT 1000
)
