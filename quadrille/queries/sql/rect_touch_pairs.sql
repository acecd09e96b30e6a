SELECT id_a, id_b,
       CASE WHEN bool_or(wide AND high) THEN 'overlap' WHEN bool_or(wide OR high) THEN 'edge'
            ELSE 'corner' END AS contact
FROM (
    SELECT a.rect_id AS id_a, b.rect_id AS id_b,
           greatest(a.xmin, b.xmin) < least(a.xmax, b.xmax) AS wide,
           greatest(a.ymin, b.ymin) < least(a.ymax, b.ymax) AS high
    FROM rects a JOIN rects b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
)
WHERE id_a < id_b GROUP BY id_a, id_b
