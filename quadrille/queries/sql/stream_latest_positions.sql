SELECT device_id, seen_at, x, y, list_sort(list_distinct(list(wid))) AS wids
FROM (
    FROM points WHERE device_id IS NOT NULL AND seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY seen_at DESC, x, y) = 1
)
LEFT JOIN windows ON xmin < x AND x < xmax AND ymin < y AND y < ymax
GROUP BY ALL
