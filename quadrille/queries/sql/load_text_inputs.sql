SELECT source AS input_name, if(source = 'window_lines', NULL, id) AS id,
       if(source = 'window_lines', name, NULL) AS wid, xmin, ymin, xmax, ymax
FROM boxes WHERE source IN ('point_lines', 'rect_lines', 'window_lines')
