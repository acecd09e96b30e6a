SELECT site_id, best.rect_id, best.dist
FROM places LEFT JOIN (
    SELECT site_id, min({'dist': sqrt(dx * dx + dy * dy), 'rect_id': rect_id}) AS best
    FROM (
        SELECT site_id, rect_id, greatest(xmin - x, x - xmax, 0) AS dx, greatest(ymin - y, y - ymax, 0) AS dy
        FROM places, rects
    )
    GROUP BY site_id
) USING (site_id)
