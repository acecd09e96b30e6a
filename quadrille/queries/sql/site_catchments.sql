SELECT site_id, count(best) AS n_points, avg(best.dist) AS mean_dist, max(best.dist) AS max_dist
FROM places LEFT JOIN (
    FROM points JOIN (
        SELECT a.x, a.y,
               min({'dist': sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), 'id': site_id}) AS best
        FROM locations a, places b GROUP BY a.x, a.y
    ) USING (x, y)
) ON site_id = best.id
GROUP BY site_id
