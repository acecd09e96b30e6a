WITH weighted AS MATERIALIZED (SELECT district, x, y, count(*) AS weight FROM district_points GROUP BY ALL),
strips AS MATERIALIZED (
    SELECT district, west, y, sum(weight) AS weight, min(x) AS xmin, max(x) AS xmax
    FROM weighted JOIN (SELECT DISTINCT district, x AS west FROM weighted) USING (district)
    WHERE x >= west AND x - west < 200 GROUP BY ALL
),
fitting AS (
    SELECT district, sum(held.weight)::BIGINT AS n_points,
           min(held.xmin) AS xmin, min(held.y) AS ymin, max(held.xmax) AS xmax, max(held.y) AS ymax
    FROM strips AS lowest JOIN strips AS held USING (district, west)
    WHERE held.y >= lowest.y AND held.y - lowest.y < 200 GROUP BY district, west, lowest.y
)
FROM fitting QUALIFY row_number() OVER (PARTITION BY district ORDER BY n_points DESC, xmin, ymin) = 1
