WITH fixes AS (
    SELECT device_id, seen_at, min([x, y])[1] AS x, min([x, y])[2] AS y
    FROM points WHERE device_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT device_id, list_distinct(list(name)) AS here, lag(here) OVER track AS earlier
    FROM fixes LEFT JOIN (FROM boxes WHERE source = 'districts') ON xmin < x AND x < xmax AND ymin < y AND y < ymax
    GROUP BY device_id, seen_at WINDOW track AS (PARTITION BY device_id ORDER BY seen_at)
)
SELECT origin, destination, count(*) AS n_moves, count(DISTINCT device_id) AS n_devices
FROM (SELECT *, unnest(here) AS destination FROM (SELECT *, unnest(earlier) AS origin FROM steps))
WHERE NOT list_contains(here, origin) AND NOT list_contains(earlier, destination)
GROUP BY ALL
