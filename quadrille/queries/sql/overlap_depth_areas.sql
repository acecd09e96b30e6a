WITH shapes AS (
    SELECT DISTINCT xmin, ymin, xmax, ymax FROM solid_rects
),
slabs AS (
    SELECT x, lead(x) OVER (ORDER BY x) - x AS width
    FROM (SELECT DISTINCT unnest([xmin, xmax]) AS x FROM shapes)
),
sides AS (
    SELECT b.*, x, width, unnest([ymin, ymax]) AS y, unnest([1, -1]) AS step
    FROM slabs a JOIN shapes b ON xmin <= x AND x < xmax
),
patches AS (
    SELECT sum(sum(step)) OVER upward AS depth,
           width * (lead(y) OVER upward - y) AS area
    FROM sides GROUP BY x, width, y
    WINDOW upward AS (PARTITION BY x ORDER BY y)
)
SELECT depth::INT AS cover_depth, fsum(area) AS area FROM patches WHERE depth > 0 GROUP BY depth
