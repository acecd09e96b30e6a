WITH shape AS (
    SELECT DISTINCT xmin, ymin, xmax, ymax FROM boxes
    WHERE source = 'union_lines' AND xmin < xmax AND ymin < ymax
),
crossings AS (
    SELECT DISTINCT x, y
    FROM (SELECT unnest([xmin, xmax]) AS x, ymin, ymax FROM shape) a
    JOIN (SELECT unnest([ymin, ymax]) AS y, xmin, xmax FROM shape) b
      ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
),
nodes AS (
    SELECT x, y,
           bool_or(x < xmax AND y < ymax) AS ne, bool_or(x > xmin AND y < ymax) AS nw,
           bool_or(x > xmin AND y > ymin) AS sw, bool_or(x < xmax AND y > ymin) AS se,
           ne::INT + nw::INT + sw::INT + se::INT AS n_covered,
           n_covered IN (1, 3) OR n_covered = 2 AND ne = sw AS is_corner
    FROM crossings a JOIN shape b ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    GROUP BY x, y
)
SELECT row_number() OVER (ORDER BY x, y) AS pos, x, y FROM nodes WHERE is_corner
