WITH shapes AS (
    SELECT a.layer AS layer_a, b.layer AS layer_b, r.*
    FROM (SELECT DISTINCT layer FROM solid_rects) a
    JOIN (SELECT DISTINCT layer FROM solid_rects) b ON a.layer < b.layer
    JOIN solid_rects r ON r.layer IN (a.layer, b.layer)
),
slabs AS (
    SELECT layer_a, layer_b, x, lead(x) OVER (PARTITION BY layer_a, layer_b ORDER BY x) - x AS width
    FROM (SELECT DISTINCT layer_a, layer_b, unnest([xmin, xmax]) AS x FROM shapes)
),
sides AS (
    SELECT b.*, x, width, unnest([ymin, ymax]) AS y, unnest([1, -1]) AS step
    FROM slabs a JOIN shapes b ON a.layer_a = b.layer_a AND a.layer_b = b.layer_b AND xmin <= x AND x < xmax
),
patches AS (
    SELECT layer_a, layer_b, sum(sum(if(layer = layer_a, step, 0))) OVER upward AS n_a,
           sum(sum(if(layer = layer_b, step, 0))) OVER upward AS n_b,
           width * (lead(y) OVER upward - y) AS area
    FROM sides GROUP BY layer_a, layer_b, x, width, y
    WINDOW upward AS (PARTITION BY layer_a, layer_b, x ORDER BY y)
)
SELECT layer_a, layer_b, fsum(if(n_a > 0, area, 0)) AS area_a, fsum(if(n_b > 0, area, 0)) AS area_b,
       fsum(if(n_a > 0 AND n_b > 0, area, 0)) AS shared_area, fsum(area) AS union_area
FROM patches WHERE n_a > 0 OR n_b > 0 GROUP BY layer_a, layer_b
