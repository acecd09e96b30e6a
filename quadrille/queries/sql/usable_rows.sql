-- The usable rows of every table, and the steps that several statements build on.
WITH RECURSIVE
points AS (
    SELECT * REPLACE (if(x = 0, 0, x) AS x, if(y = 0, 0, y) AS y)
    FROM geo_points WHERE isfinite(x) AND isfinite(y)
),
locations AS (SELECT x, y, count(*) AS n_points FROM points GROUP BY ALL),
places AS (SELECT * FROM sites WHERE isfinite(x) AND isfinite(y)),
winning_edits AS (
    SELECT * FROM rect_edits
    WHERE edit_kind = 'delete'
       OR edit_kind = 'put' AND isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
    QUALIFY row_number() OVER (PARTITION BY rect_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_rects AS (
    SELECT rect_id, x1, y1, x2, y2, layer, NULL::BIGINT AS edit_id FROM geo_rects
    WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
      AND rect_id NOT IN (SELECT rect_id FROM winning_edits)
    UNION ALL
    SELECT rect_id, x1, y1, x2, y2, layer, edit_id FROM winning_edits WHERE edit_kind = 'put'
),
split_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           [trim(f, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) FOR f IN fields] AS bare,
           bare[skipped + 1 : skipped + width] AS numbers
    FROM (
        SELECT 'point_lines' AS input_name, 1 AS skipped, 2 AS width, * FROM point_lines
        UNION ALL SELECT 'xy_lines', 0, 2, * FROM xy_lines
        UNION ALL SELECT 'rect_lines', 1, 4, * FROM rect_lines
        UNION ALL SELECT 'window_lines', 1, 4, * FROM window_lines
        UNION ALL SELECT 'union_lines', 0, 4, * FROM union_lines
        UNION ALL SELECT 'range_lines', 0, 4, * FROM range_lines
    )
),
judged_lines AS (
    SELECT input_name, line_no, fields[1] AS wid, try_cast(bare[1] AS BIGINT) AS id,
           [try_cast(n AS DOUBLE) FOR n IN numbers] AS v,
           CASE WHEN bare = [''] THEN 'blank'
                WHEN input_name = 'union_lines' AND regexp_matches(line, '[xy]') THEN 'header'
                WHEN len(fields) < skipped + width THEN 'short'
                WHEN input_name IN ('point_lines', 'rect_lines')
                     AND (id IS NULL OR NOT regexp_full_match(bare[1], '[+-]?[0-9]+')) THEN 'bad_id'
                WHEN width > len([n FOR n IN numbers IF isfinite(try_cast(n AS DOUBLE))
                     AND regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')])
                     THEN 'bad_coordinate'
                ELSE 'ok' END AS verdict
    FROM split_lines
),
boxes AS NOT MATERIALIZED (
    SELECT source, id, name, line_no,
           if(least(x1, x2) = 0, 0, least(x1, x2)) AS xmin,
           if(least(y1, y2) = 0, 0, least(y1, y2)) AS ymin,
           if(greatest(x1, x2) = 0, 0, greatest(x1, x2)) AS xmax,
           if(greatest(y1, y2) = 0, 0, greatest(y1, y2)) AS ymax
    FROM (
        SELECT input_name AS source, id, wid AS name, line_no, v[1] AS x1, v[2] AS y1, v[-2] AS x2, v[-1] AS y2
        FROM judged_lines WHERE verdict = 'ok'
        UNION ALL SELECT 'geo_rects', rect_id, layer, NULL, x1, y1, x2, y2 FROM geo_rects
        UNION ALL SELECT 'edited_rects', rect_id, layer, NULL, x1, y1, x2, y2 FROM edited_rects
        UNION ALL SELECT 'geo_windows', NULL, wid, NULL, x1, y1, x2, y2 FROM geo_windows
        UNION ALL SELECT 'districts', NULL, district, NULL, x1, y1, x2, y2 FROM districts
    )
    WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
),
rects AS (SELECT id AS rect_id, name AS layer, xmin, ymin, xmax, ymax FROM boxes WHERE source = 'geo_rects'),
solid_rects AS (SELECT * FROM rects WHERE xmin < xmax AND ymin < ymax),
windows AS (SELECT name AS wid, xmin, ymin, xmax, ymax FROM boxes WHERE source = 'geo_windows'),
window_points AS (
    SELECT wid, points.* FROM points JOIN windows ON xmin < x AND x < xmax AND ymin < y AND y < ymax
),
district_points AS (
    SELECT name AS district, points.* FROM points JOIN boxes
    ON source = 'districts' AND xmin < x AND x < xmax AND ymin < y AND y < ymax
)
