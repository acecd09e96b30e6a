WITH fixes AS (
    SELECT device_id, seen_at, min([x, y])[1] AS x, min([x, y])[2] AS y,
           row_number() OVER (PARTITION BY device_id ORDER BY seen_at) AS fix_no
    FROM points WHERE device_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY device_id, seen_at
),
present AS (
    SELECT DISTINCT device_id, wid, seen_at, fix_no
    FROM fixes JOIN windows ON xmin < x AND x < xmax AND ymin < y AND y < ymax
)
SELECT device_id, wid, min(seen_at) AS entered_at, max(seen_at) AS last_at, count(*) AS n_fixes
FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY device_id, wid ORDER BY fix_no) AS run FROM present)
GROUP BY device_id, wid, run
