"""Parse polygons in well-known text (WKT), as exported by GIS tools and spatial databases.

``POLYGON`` and ``MULTIPOLYGON`` are accepted with any case and spacing, optionally double-quoted or
prefixed with ``SRID=n;``. Z and M values are ignored. Parsing uses only built-in Spark functions.
"""

from pyspark.sql import DataFrame

from quadrille.functions.geometry import POINT, all_finite
from quadrille.functions.sql import comma_separated, prefix_columns
from quadrille.sources.text import NUMBER_PATTERN, LineFormat

# Matches a geometry after removing whitespace and replacing each ring with r and each ring list with p.
_STRUCTURE_PATTERN = r'\A("?+)(?:SRID=\d++;)?+(?:POLYGONZ?M?(?:p|EMPTY)|MULTIPOLYGONZ?M?(?:\(p(?:,p)*+\)|EMPTY))\1\z'
_VERTEX_PATTERN = rf"\A\s*+({NUMBER_PATTERN})\s++({NUMBER_PATTERN})(?:\s++{NUMBER_PATTERN}){{0,2}}\s*+\z"


def parse_polygons(df: DataFrame, wkt_expr: str) -> DataFrame:
    """Parse the SQL expression ``wkt_expr`` into a ``verdict`` and ``rings``, arrays of ``x``/``y`` vertices.
    The rings are valid only if the verdict is 'ok'.

    The verdict is the first match among 'bad_geometry' (null, unsupported type or malformed parentheses),
    'bad_coordinate', 'open_ring' (fewer than four vertices, or not closed) and 'ok'.
    An empty polygon has no rings.
    """
    structure_expr = f"upper({wkt_expr})"
    for pattern, replacement in (
        (r"\([^()]*+\)", "r"),
        (r"\s++", ""),
        (r"\(r(?:,r)*+\)", "p"),
    ):
        structure_expr = (
            f"regexp_replace({structure_expr}, r'{pattern}', '{replacement}')"
        )
    vertex_fields = comma_separated(
        f"try_cast(regexp_extract(vertex, r'{_VERTEX_PATTERN}', {group}) AS double) + 0D AS {axis}"
        for group, axis in enumerate(POINT, 1)
    )
    raw_rings_expr = rf"regexp_extract_all({wkt_expr}, r'\(([^()]*+)\)')"
    rings_expr = f"transform({raw_rings_expr}, ring -> transform(split(ring, ','), vertex -> struct({vertex_fields})))"
    verdict_expr = f"""CASE WHEN ({structure_expr} RLIKE r'{_STRUCTURE_PATTERN}') IS NOT TRUE THEN 'bad_geometry'
        WHEN exists(flatten(_rings), vertex -> NOT {all_finite(*prefix_columns("vertex.", POINT))}) THEN 'bad_coordinate'
        WHEN exists(_rings, ring -> size(ring) < 4 OR ring[0] != element_at(ring, -1)) THEN 'open_ring'
        ELSE 'ok' END AS verdict"""
    # The generator blocks predicate pushdown, so filters reuse the parsed rings instead of reparsing.
    output_expr = f"inline(array(struct({verdict_expr}, _rings AS rings)))"
    return df.selectExpr("*", f"{rings_expr} AS _rings").selectExpr(
        "* EXCEPT (_rings)", output_expr
    )


def explode_ring_vertices(polygons_df: DataFrame, key: str) -> DataFrame:
    """Explode parsed ``rings`` into one row per ``key``, ``ring`` and ``pos``, as used by polygon joins.
    The closing vertex of each ring is dropped."""
    rings_df = polygons_df.selectExpr(key, "posexplode(rings) AS (ring, vertices)")
    vertices_df = rings_df.selectExpr(
        key,
        "ring",
        "posexplode(slice(vertices, 1, size(vertices) - 1)) AS (pos, vertex)",
    )
    return vertices_df.select(key, "ring", "pos", "vertex.*")


class _PolygonLineFormat(LineFormat):
    """Lines of ``wid,geometry``. The verdict is 'blank', 'short' (no comma), or set by ``parse_polygons``."""

    def parse(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = parse_polygons(
            lines_df.selectExpr("*", "split(line, ',', 2) AS _fields"),
            "get(_fields, 1)",
        )
        verdict_expr = r"CASE WHEN line RLIKE r'\A\s*+\z' THEN 'blank' WHEN size(_fields) < 2 THEN 'short' ELSE verdict END"
        return parsed_df.selectExpr(
            *lines_df.columns,
            f"{verdict_expr} AS verdict",
            "_fields[0] AS wid",
            "rings",
        )


POLYGONS = _PolygonLineFormat("wid", POINT)
