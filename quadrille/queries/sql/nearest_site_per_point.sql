SELECT point_id, x, y, best.site_id, best.dist
FROM points LEFT JOIN (
    SELECT a.x, a.y,
           min({'dist': sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), 'site_id': site_id}) AS best
    FROM locations a, places b GROUP BY a.x, a.y
) USING (x, y)
