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
),
shape AS (
    SELECT DISTINCT xmin, ymin, xmax, ymax FROM solid_rects
),
crossings AS (
    SELECT DISTINCT x, y
    FROM (SELECT unnest([xmin, xmax]) AS x, ymin, ymax FROM shape) a
    JOIN (SELECT unnest([ymin, ymax]) AS y, xmin, xmax FROM shape) b
      ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
),
nodes AS (
    SELECT x, y,
           bool_or(x < xmax AND y < ymax) AS ne, bool_or(x > xmin AND y < ymax) AS nw,
           bool_or(x > xmin AND y > ymin) AS sw, bool_or(x < xmax AND y > ymin) AS se,
           ne::INT + nw::INT + sw::INT + se::INT AS n_covered,
           n_covered IN (1, 3) OR n_covered = 2 AND ne = sw AS is_corner
    FROM crossings a JOIN shape b ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
    GROUP BY x, y
)
SELECT DISTINCT group_x, group_y, x, y
FROM nodes JOIN grouped ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax WHERE is_corner
