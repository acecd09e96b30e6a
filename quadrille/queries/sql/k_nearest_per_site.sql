SELECT site_id, generate_subscripts(best, 1)::INT AS pos, unnest(best)[2] AS x, unnest(best)[3] AS y,
       unnest(best)[1] AS dist
FROM (
    SELECT site_id, min([sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), b.x, b.y], 5) AS best
    FROM places a, locations b GROUP BY site_id
)
