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
SELECT group_x, group_y, best.near_x, best.near_y, best.dist
FROM (
    SELECT group_x, group_y,
           min({'dist': sqrt(dx * dx + dy * dy), 'near_x': near_x, 'near_y': near_y})
               FILTER (group_x != near_x OR group_y != near_y) AS best
    FROM (
        SELECT a.group_x, a.group_y, b.group_x AS near_x, b.group_y AS near_y,
               greatest(a.xmin - b.xmax, b.xmin - a.xmax, 0) AS dx,
               greatest(a.ymin - b.ymax, b.ymin - a.ymax, 0) AS dy
        FROM grouped a, grouped b
    )
    GROUP BY ALL
)
