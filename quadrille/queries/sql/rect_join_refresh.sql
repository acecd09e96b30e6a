SELECT wid, id AS rect_id, if(min(source) = 'edited_rects', 'added', 'removed') AS delta
FROM (FROM boxes WHERE source IN ('geo_rects', 'edited_rects')) a
JOIN windows b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
GROUP BY wid, id HAVING count(DISTINCT source) = 1
