WITH given AS MATERIALIZED (SELECT DISTINCT xmin AS x, ymin AS y FROM boxes WHERE source = 'xy_lines'),
facing AS MATERIALIZED (
    SELECT direction, x, y, east * x AS u, north * y AS v
    FROM given, (VALUES ('ne', 1, 1), ('nw', -1, 1), ('se', 1, -1), ('sw', -1, -1)) AS ways(direction, east, north)
)
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY x) AS pos, x, y
FROM facing AS own ANTI JOIN facing AS other
ON own.direction = other.direction AND other.u >= own.u AND other.v >= own.v AND (other.u > own.u OR other.v > own.v)
