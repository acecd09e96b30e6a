SELECT row_number() OVER (ORDER BY a.id) AS pos, a.id
FROM (FROM boxes WHERE source = 'point_lines') a
JOIN (FROM boxes WHERE source = 'range_lines' ORDER BY line_no LIMIT 1) b
  ON b.xmin < a.xmin AND a.xmin < b.xmax AND b.ymin < a.ymin AND a.ymin < b.ymax
