WITH fixes AS (
    SELECT device_id, seen_at, min([x, y])[1] AS x, min([x, y])[2] AS y,
           lead(seen_at) OVER (PARTITION BY device_id ORDER BY seen_at) AS next_at
    FROM points WHERE device_id IS NOT NULL AND received_at <= seen_at + INTERVAL 1 HOUR GROUP BY device_id, seen_at
),
present AS (
    SELECT DISTINCT device_id, wid, seen_at, if(next_at <= seen_at + INTERVAL 300 SECOND, next_at, NULL) AS next_at
    FROM fixes JOIN windows ON xmin < x AND x < xmax AND ymin < y AND y < ymax
),
marked AS (
    SELECT *, seen_at IS DISTINCT FROM lag(next_at) OVER (PARTITION BY device_id, wid ORDER BY seen_at) AS enters
    FROM present
),
stays AS (
    SELECT device_id, wid, entered_at, max(seen_at) AS last_at, arg_max_null(next_at, seen_at) AS left_at,
           min(seen_at) FILTER (seen_at >= entered_at + INTERVAL 120 SECOND) AS dwelt_at
    FROM (
        SELECT *, max(if(enters, seen_at, NULL)) OVER (PARTITION BY device_id, wid ORDER BY seen_at) AS entered_at
        FROM marked
    )
    GROUP BY ALL
)
SELECT device_id, wid, 'enter' AS alert, entered_at AS alert_at FROM stays
UNION ALL SELECT device_id, wid, 'dwell', dwelt_at FROM stays WHERE dwelt_at IS NOT NULL
UNION ALL SELECT device_id, wid, 'leave', left_at FROM stays WHERE left_at IS NOT NULL
UNION ALL SELECT device_id, wid, 'lost', last_at + INTERVAL 300 SECOND FROM stays WHERE left_at IS NULL
