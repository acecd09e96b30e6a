WITH RECURSIVE spots AS MATERIALIZED (SELECT x, y, row_number() OVER (ORDER BY x, y) AS spot FROM locations),
neighbours AS MATERIALIZED (
    SELECT a.spot AS one, b.spot AS other, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
    FROM spots a JOIN spots b ON b.x BETWEEN a.x - 11 AND a.x + 11
    WHERE dist <= 10
),
cores(spot, leader) USING KEY (spot) AS (
    SELECT one, one FROM neighbours GROUP BY one HAVING count(*) > 4
    UNION ALL
    SELECT other, min(changed.leader)
    FROM cores changed JOIN neighbours ON one = changed.spot
    JOIN recurring.cores known ON known.spot = other
    WHERE changed.leader < known.leader GROUP BY other
),
joined AS (
    SELECT one AS spot, if(bool_or(one = other), 'core', 'border') AS kind,
           first(leader ORDER BY dist, other) AS leader
    FROM neighbours JOIN cores ON cores.spot = other GROUP BY one
)
SELECT a.x, a.y, coalesce(kind, 'noise') AS point_kind, b.x AS cluster_x, b.y AS cluster_y
FROM spots a LEFT JOIN joined USING (spot) LEFT JOIN spots b ON b.spot = leader
