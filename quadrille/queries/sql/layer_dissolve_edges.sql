WITH shape AS (
    SELECT DISTINCT layer, xmin, ymin, xmax, ymax FROM solid_rects
),
crossings AS (
    SELECT DISTINCT a.layer, x, y
    FROM (SELECT layer, unnest([xmin, xmax]) AS x, ymin, ymax FROM shape) a
    JOIN (SELECT layer, unnest([ymin, ymax]) AS y, xmin, xmax FROM shape) b
      ON a.layer = b.layer AND x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
),
nodes AS (
    SELECT a.layer, x, y,
           bool_or(x < xmax AND y < ymax) AS ne, bool_or(x > xmin AND y < ymax) AS nw,
           bool_or(x > xmin AND y > ymin) AS sw, bool_or(x < xmax AND y > ymin) AS se,
           ne::INT + nw::INT + sw::INT + se::INT AS n_covered,
           n_covered IN (1, 3) OR n_covered = 2 AND ne = sw AS is_corner
    FROM crossings a JOIN shape b ON a.layer = b.layer AND x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    GROUP BY a.layer, x, y
)
SELECT layer, x AS from_x, y AS from_y, step[1] AS to_x, step[2] AS to_y
FROM (
    SELECT layer, x, y, unnest([
        if(ne AND NOT se, [lead(x) OVER level, y], NULL), if(sw AND NOT nw, [lag(x) OVER level, y], NULL),
        if(nw AND NOT ne, [x, lead(y) OVER upright], NULL), if(se AND NOT sw, [x, lag(y) OVER upright], NULL)
    ]) AS step
    FROM nodes WHERE is_corner
    WINDOW level AS (PARTITION BY layer, y ORDER BY x), upright AS (PARTITION BY layer, x ORDER BY y)
)
WHERE step IS NOT NULL
