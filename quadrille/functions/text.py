"""SQL expressions that format results as text."""

from quadrille.functions.geometry import POINT, Point


def format_point(point: Point = POINT) -> str:
    """Format a point as ``x,y``, using numbers that round-trip exactly, such as 123.0, 1.0E7 and 1.0E-4."""
    return f"concat(string({point[0]}), ',', string({point[1]}))"


def format_id_list(key: str, ids: str) -> str:
    """Format a key and an array of ids as ``key,id,id,...``."""
    return f"concat({key}, ',', array_join(cast({ids} AS array<string>), ','))"
