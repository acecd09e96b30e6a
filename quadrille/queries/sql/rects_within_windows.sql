SELECT wid, count(*) AS n_matches, list(rect_id ORDER BY rect_id) AS rect_ids
FROM rects a JOIN windows b ON b.xmin <= a.xmin AND a.xmax <= b.xmax AND b.ymin <= a.ymin AND a.ymax <= b.ymax
GROUP BY wid
