SELECT wid, rect_id, greatest(a.xmin, b.xmin) AS xmin, greatest(a.ymin, b.ymin) AS ymin,
       least(a.xmax, b.xmax) AS xmax, least(a.ymax, b.ymax) AS ymax
FROM rects a JOIN windows b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
