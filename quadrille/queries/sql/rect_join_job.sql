SELECT row_number() OVER (ORDER BY b.name) AS pos, b.name AS wid, count(*) AS n_matches,
       b.name || ',' || string_agg(a.id::VARCHAR, ',' ORDER BY a.id) AS line
FROM (FROM boxes WHERE source = 'rect_lines') a
JOIN (FROM boxes WHERE source = 'window_lines') b
  ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
GROUP BY b.name
