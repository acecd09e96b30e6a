SELECT wid, point_id, min(received_at) AS first_received_at FROM window_points GROUP BY ALL
