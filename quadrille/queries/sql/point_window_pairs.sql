SELECT wid, point_id, x, y FROM window_points
