WITH shapes AS (
    SELECT *, 1 AS is_window FROM windows WHERE xmin < xmax AND ymin < ymax
    UNION
    SELECT wid, greatest(a.xmin, b.xmin), greatest(a.ymin, b.ymin), least(a.xmax, b.xmax), least(a.ymax, b.ymax), 0
    FROM solid_rects a JOIN windows b ON a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
    WHERE b.xmin < b.xmax AND b.ymin < b.ymax
),
slabs AS (
    SELECT wid, x, lead(x) OVER (PARTITION BY wid ORDER BY x) - x AS width
    FROM (SELECT DISTINCT wid, unnest([xmin, xmax]) AS x FROM shapes)
),
sides AS (
    SELECT b.*, x, width, unnest([ymin, ymax]) AS y, unnest([1, -1]) AS step
    FROM slabs a JOIN shapes b ON a.wid = b.wid AND xmin <= x AND x < xmax
),
patches AS (
    SELECT wid, sum(sum(step * is_window)) OVER upward AS n_windows,
           sum(sum(step * (1 - is_window))) OVER upward AS n_rects,
           width * (lead(y) OVER upward - y) AS area
    FROM sides GROUP BY wid, x, width, y
    WINDOW upward AS (PARTITION BY wid, x ORDER BY y)
)
SELECT wid, fsum(area) AS window_area, fsum(if(n_rects > 0, area, 0)) AS covered_area,
       covered_area / window_area AS covered_share
FROM patches WHERE n_windows > 0 GROUP BY wid
