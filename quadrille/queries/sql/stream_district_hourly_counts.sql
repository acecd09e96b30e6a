SELECT district, date_trunc('hour', seen_at) AS hour_start,
       count(*) FILTER (received_at <= seen_at + INTERVAL 1 HOUR) AS n_on_time,
       count(*) FILTER (received_at > seen_at + INTERVAL 1 HOUR) AS n_late
FROM district_points WHERE seen_at IS NOT NULL GROUP BY ALL
