WITH cells AS (
    SELECT floor(x / 100)::BIGINT AS cell_x, floor(y / 100)::BIGINT AS cell_y, seen_at::DATE AS seen_day, count(*) AS n_points
    FROM points WHERE seen_at IS NOT NULL AND greatest(abs(x), abs(y)) <= 1e15 GROUP BY ALL
),
near AS (
    SELECT a.*, count(*)::INTEGER AS near_cells, sum(b.n_points)::BIGINT AS near_points
    FROM cells a JOIN cells b
    ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1 AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.seen_day - b.seen_day) <= 1
    GROUP BY ALL
)
SELECT near.*, if(s > 0 AND near_cells < n,
    (near_points * n - total * near_cells) / n / (s * sqrt(near_cells * (n - near_cells) / (n - 1))), NULL) AS z_score
FROM near, (SELECT count(*) AS n, sum(n_points) AS total, stddev_pop(n_points) AS s FROM cells)
