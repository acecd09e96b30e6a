WITH valid AS (
    SELECT DISTINCT * FROM rect_edits
    WHERE edit_kind = 'delete'
       OR edit_kind = 'put' AND isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
),
timed AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM points WHERE seen_at IS NOT NULL),
held AS (
    SELECT row_no, point_id, seen_at, rect_id, NULL::BIGINT AS edit_id
    FROM timed JOIN rects ON xmin < x AND x < xmax AND ymin < y AND y < ymax
    UNION
    SELECT row_no, point_id, seen_at, rect_id, edit_id FROM timed JOIN valid
    ON edit_kind = 'put' AND least(x1, x2) < x AND x < greatest(x1, x2) AND least(y1, y2) < y AND y < greatest(y1, y2)
)
SELECT point_id, seen_at, rect_id, edit_id FROM held
WHERE edit_id IS NOT DISTINCT FROM (
    SELECT v.edit_id FROM valid v WHERE v.rect_id = held.rect_id AND v.edited_at <= held.seen_at
    ORDER BY v.edited_at DESC, v.edit_id DESC LIMIT 1
)
