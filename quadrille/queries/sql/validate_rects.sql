SELECT rect_id, status, if(usable, least(x1, x2), NULL) AS xmin, if(usable, least(y1, y2), NULL) AS ymin,
       if(usable, greatest(x1, x2), NULL) AS xmax, if(usable, greatest(y1, y2), NULL) AS ymax,
       if(usable, x1 > x2 OR y1 > y2, NULL) AS swapped, count(*) OVER (PARTITION BY rect_id) AS id_rows
FROM (
    SELECT *, isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2) AS usable,
           CASE WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 'missing'
                WHEN NOT usable THEN 'non_finite'
                WHEN x1 = x2 AND y1 = y2 THEN 'point'
                WHEN x1 = x2 OR y1 = y2 THEN 'segment'
                ELSE 'area' END AS status
    FROM (
        SELECT rect_id, if(x1 = 0, 0, x1) AS x1, if(y1 = 0, 0, y1) AS y1,
               if(x2 = 0, 0, x2) AS x2, if(y2 = 0, 0, y2) AS y2
        FROM geo_rects
    )
)
