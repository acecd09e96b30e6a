WITH reaches AS (
    SELECT a.x, a.y, min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), 1)[-1] AS reach
    FROM locations a, locations b WHERE a.x != b.x OR a.y != b.y GROUP BY a.x, a.y
),
neighbours AS (
    SELECT a.x, a.y, reach, b.x AS near_x, b.y AS near_y,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
    FROM reaches a JOIN locations b ON b.x BETWEEN a.x - 2 * reach AND a.x + 2 * reach
    WHERE dist <= reach AND (a.x != b.x OR a.y != b.y)
    QUALIFY row_number() OVER (PARTITION BY a.x, a.y ORDER BY dist, near_x, near_y) <= 1
)
SELECT x, y, n_points, near_x, near_y, dist FROM locations LEFT JOIN neighbours USING (x, y)
