WITH fixes AS (SELECT DISTINCT device_id, seen_at, x, y FROM points)
SELECT device_a, device_b, count(*) AS n_encounters, min(dist) AS min_dist, min(earlier) AS first_at
FROM (
    SELECT a.device_id AS device_a, b.device_id AS device_b, least(a.seen_at, b.seen_at) AS earlier,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
    FROM fixes a JOIN fixes b ON b.x BETWEEN a.x - 26 AND a.x + 26
    WHERE abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 300000000
)
WHERE device_a < device_b AND dist <= 25 GROUP BY ALL
