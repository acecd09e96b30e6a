WITH RECURSIVE fixes AS (
    SELECT device_id, seen_at, min([x, y])[1] AS x, min([x, y])[2] AS y
    FROM points WHERE device_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY device_id, seen_at
),
steps AS (
    SELECT *, x - lag(x) OVER track AS dx, y - lag(y) OVER track AS dy, lag(seen_at) OVER track AS before
    FROM fixes WINDOW track AS (PARTITION BY device_id ORDER BY seen_at)
),
trips AS MATERIALIZED (
    SELECT device_id, started_at, list(x ORDER BY seen_at) AS xs, list(y ORDER BY seen_at) AS ys FROM (
        SELECT *, max(if(seen_at <= before + INTERVAL 300 SECOND AND sqrt(dx * dx + dy * dy) <= 1000, NULL, seen_at))
            OVER (PARTITION BY device_id ORDER BY seen_at) AS started_at
        FROM steps
    ) GROUP BY ALL HAVING count(*) > 1
),
pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, a, b FROM trips AS a JOIN trips AS b
    ON a.device_id < b.device_id AND abs(a.xs[1] - b.xs[1]) <= 101
),
-- Every width up to 100 that some coupling has when it pairs the fixes i and j.
couplings AS (
    SELECT pair, 0 AS i, 0 AS j, 0::DOUBLE AS width FROM pairs
    UNION
    SELECT pair, i, j, greatest(width, sqrt(dx * dx + dy * dy)) FROM (
        SELECT pair, width, c.i + di AS i, c.j + dj AS j,
               a.xs[c.i + di] - b.xs[c.j + dj] AS dx, a.ys[c.i + di] - b.ys[c.j + dj] AS dy
        FROM couplings AS c JOIN pairs USING (pair), (VALUES (0, 1), (1, 0), (1, 1)) AS moves(di, dj)
    ) WHERE sqrt(dx * dx + dy * dy) <= 100
)
SELECT a.device_id AS device_a, a.started_at AS start_a, b.device_id AS device_b, b.started_at AS start_b,
       min(width) AS frechet_dist
FROM couplings JOIN pairs USING (pair) WHERE i = len(a.xs) AND j = len(b.xs) GROUP BY ALL
