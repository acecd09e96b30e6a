SELECT site_id, point_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM places a JOIN points b ON b.x BETWEEN a.x - 51 AND a.x + 51
WHERE dist <= 50
