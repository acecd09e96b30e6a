WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY xmin, ymin) AS member FROM solid_rects
),
contacts AS MATERIALIZED (
    SELECT a.member AS one, b.member AS other FROM members a JOIN members b
    ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
),
leaders(member, leader) USING KEY (member) AS (
    SELECT member, member FROM members
    UNION ALL
    SELECT other, min(changed.leader)
    FROM leaders changed JOIN contacts ON one = changed.member
    JOIN recurring.leaders known ON known.member = other
    WHERE changed.leader < known.leader GROUP BY other
),
grouped AS (
    SELECT a.*, b.xmin AS group_x, b.ymin AS group_y
    FROM members a JOIN leaders USING (member) JOIN members b ON b.member = leader
)
SELECT group_x, group_y, sum(n)::BIGINT AS n_points, count(DISTINCT device_id) AS n_devices
FROM (
    SELECT group_x, group_y, x, y, device_id, n
    FROM (SELECT x, y, device_id, count(*) AS n FROM points GROUP BY ALL)
    JOIN grouped ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    GROUP BY ALL
    HAVING bool_or(x < xmax AND y < ymax) AND bool_or(x > xmin AND y < ymax)
       AND bool_or(x > xmin AND y > ymin) AND bool_or(x < xmax AND y > ymin)
)
GROUP BY ALL
