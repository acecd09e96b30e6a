WITH slabs AS (
    SELECT layer, x AS west, lead(x) OVER (PARTITION BY layer ORDER BY x) AS east
    FROM (SELECT DISTINCT layer, unnest([xmin, xmax]) AS x FROM solid_rects)
),
bands AS (
    SELECT slabs.layer, east - west AS width, ymin, ymax, max(ymax) OVER (
        PARTITION BY slabs.layer, west ORDER BY ymin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM slabs JOIN solid_rects ON slabs.layer = solid_rects.layer AND xmin <= west AND east <= xmax
)
SELECT layer, sum(width * greatest(ymax - greatest(ymin, reach), 0)) AS area FROM bands GROUP BY layer
