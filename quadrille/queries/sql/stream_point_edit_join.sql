SELECT edit_id, rect_id, point_id, seen_at, received_at > seen_at + INTERVAL 1 HOUR AS is_late
FROM points JOIN (
    SELECT DISTINCT * FROM rect_edits
    WHERE edit_kind = 'put' AND isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
) ON least(x1, x2) < x AND x < greatest(x1, x2) AND least(y1, y2) < y AND y < greatest(y1, y2)
WHERE seen_at BETWEEN edited_at - INTERVAL 24 HOUR AND edited_at + INTERVAL 24 HOUR
