SELECT wid, count(*) AS n_matches, list(rect_id ORDER BY rect_id) AS rect_ids
FROM rects a JOIN windows b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
GROUP BY wid
