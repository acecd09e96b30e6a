SELECT row_number() OVER (ORDER BY b.name) AS pos, b.name AS wid, count(*) AS n_matches,
       b.name || ',' || string_agg(a.id::VARCHAR, ',' ORDER BY a.id) AS line
FROM (FROM boxes WHERE source = 'point_lines') a
JOIN (FROM boxes WHERE source = 'window_lines') b
  ON b.xmin < a.xmin AND a.xmin < b.xmax AND b.ymin < a.ymin AND a.ymin < b.ymax
GROUP BY b.name
