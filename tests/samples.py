"""Small synthetic test datasets, including malformed lines and invalid rows."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quadrille.sources.dataset import SCHEMAS
from tests.support import arrow_table

# Daylight saving time starts a few hours after this in the test time zone.
_START = datetime(2024, 3, 9, 23, 50)
_UNUSABLE_VALUES = (None, math.nan, math.inf, -math.inf)
_MALFORMED_LINES = (
    "",
    " \t",
    "x1,y1,x2,y2",
    "ID,X,Y,X,Y",
    "1;2;3;4;5",
    "7",
    "P17,1,2,3,4",
    "17.5,1,2,3,4",
    "99999999999999999999,1,2,3,4",
    "1,NaN,2,3,4",
    "1,Infinity,2,3,4",
    "1,1e999,2,3,4",
    "1,12..5,2,3,4",
    "1,5d,2,3,4",
    "1,0X10,2,3,4",
    "1,٥,2,3,4",
    "1,,2,3,4",
    "1,2\u00a0,2,3,4",
    "1,2 2,2,3,4",
)


def _make_points(rng: random.Random, count: int) -> list[tuple]:
    """Generate points from grids with ties, a hot spot at the origin, a line, a circle, a cluster and outliers."""
    generators = (
        lambda: (5.0 * rng.randint(-8, 8), 5.0 * rng.randint(-8, 8)),
        lambda: (1.0 * rng.randint(-40, 40), 1.0 * rng.randint(-40, 40)),
        lambda: (rng.choice((0.0, -0.0)), rng.choice((0.0, -0.0))),
        lambda: (0.1 * (step := rng.randint(0, 300)), 0.3 * step),
        lambda: (
            -300 + 90 * math.cos(angle := rng.uniform(0, 7)),
            90 * math.sin(angle),
        ),
        lambda: (20 + rng.random() / 50, -17 + rng.random() / 50),
        lambda: (rng.uniform(-4e5, 4e5), rng.uniform(-4e5, 4e5)),
    )
    kinds = rng.choices(
        range(len(generators)), weights=(6, 3, 7, 1, 3, 1, 0.5), k=count
    )
    return [(*generators[kind](), kind) for kind in kinds]


def _make_rects(rng: random.Random, count: int) -> list[tuple]:
    """Generate grid-aligned rectangles, a checkerboard, nested rings with islands, a dense stack and a chain."""
    rects = []
    for _ in range(count):
        x = 5 * rng.randint(-9, 9)
        y = 5 * rng.randint(-9, 9)
        rects.append(
            (
                x,
                y,
                x + 5 * rng.choice((0, 1, 1, 1, 2, 4)),
                y + 5 * rng.choice((0, 1, 1, 1, 2, 4)),
            )
        )
    rects += [
        (60 + i, j, 61 + i, j + 1) for i in range(5) for j in range(5) if (i + j) % 2
    ]
    for r in (90, 60, 30):
        parts = [
            (-r, -r, r, 5 - r),
            (-r, r - 5, r, r),
            (-r, -r, 5 - r, r),
            (r - 5, -r, r, r),
            (10 - r, 0, 15 - r, 5),
        ]
        rects += [(x1 - 300, y1, x2 - 300, y2) for x1, y1, x2, y2 in parts]
    rects += [
        (10 + i / 64, -25 + i / 64, 22 + i / 64, -16 + i / 64)
        for i in range(count // 3)
    ]
    rects += [
        (100 + 2 * i, 50 + i % 2, 102 + 2 * i, 52 + i % 2) for i in range(count // 3)
    ]
    rects.append((-2e5, 3e5, -1e5, 3e5 + 0.001))
    swapped = [
        (*rng.sample(rect[::2], 2), *rng.sample(rect[1::2], 2)) for rect in rects
    ]
    return [
        tuple(float(v) or rng.choice((0.0, -0.0)) for v in (x1, y1, x2, y2))
        for x1, x2, y1, y2 in swapped
    ]


def _make_windows(rng: random.Random) -> list[tuple]:
    names = [
        "2",
        "10",
        "010",
        "",
        " a",
        "a",
        "A",
        "é",
        "～",
        "\U0001f600",
        "w" * 300,
        *["unnamed"] * 4,
    ]
    corners = [tuple(5.0 * rng.randint(-9, 9) for _ in range(4)) for _ in range(30)]
    corners += [
        (-5e5, -5e5, 5e5, 4e5),
        (-400.0, 100.0, -200.0, -100.0),
        (-1e5, 4.9, 1e5, 5.1),
    ]
    return [(rng.choice(names), *box) for box in corners] + [
        ("far", 9e6, 9e6, 9.1e6, 9.1e6)
    ]


def _with_edge_case_rows(
    rng: random.Random, rows: list[tuple], coordinate_indices: range
) -> list[tuple]:
    invalid_rows = [list(rng.choice(rows)) for _ in _UNUSABLE_VALUES]
    for row, value in zip(invalid_rows, _UNUSABLE_VALUES):
        row[rng.choice(coordinate_indices)] = value
    rows = rows + rng.choices(rows, k=len(rows) // 10) + invalid_rows
    return rng.sample(rows, len(rows))


def _make_lines(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    float_formats = ("{!r}", "{!r}", " {!r}\t", "{:+}", "{:.17E}")

    def format_line(row: tuple) -> str:
        fields = (
            rng.choice(float_formats).format(v) if isinstance(v, float) else str(v)
            for v in row
        )
        return ",".join(fields) + rng.choice(("",) * 9 + (",", ",extra", "\r"))

    other_lines = [*map(format_line, rows + rows[:5]), *_MALFORMED_LINES]
    lines = [",".join(map(str, rows[0])), *rng.sample(other_lines, len(other_lines))]
    return rng.sample(
        [(3 * index + 1, text) for index, text in enumerate(lines)], len(lines)
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with ties, boundary cases, hot keys, duplicates and invalid values."""
    rng = random.Random(seed)

    def random_time() -> datetime:
        return _START + timedelta(
            seconds=300 * rng.randint(0, 45), microseconds=rng.choice((0, 0, 1))
        )

    def random_id() -> int:
        return rng.choice(
            (7, rng.randint(-5, 120), rng.randint(1, 120), 2**40 + rng.randint(0, 9))
        )

    def random_layer() -> str | None:
        return rng.choice(("building", "building", "Building", "road", "road ", None))

    points = []
    for x, y, kind in _make_points(rng, 320):
        device = (
            100 + kind if kind in (3, 4) else rng.choice((0, 0, 0, None, *range(1, 9)))
        )
        event_time = random_time()
        delay = timedelta(seconds=rng.choice((-1, 5, 3600, 3600.000001, 90000)))
        points.append(
            (
                random_id(),
                x,
                y,
                device,
                None if rng.random() < 0.03 else event_time,
                event_time + delay,
            )
        )
    shapes = [
        [(5, 5)],
        [(5, 5)],
        [(5, 0), (5, 20)],
        [(0, 0), (10, 10)],
        [(0, 5), (9, 5)],
        [(0, 1), (4, 5)],
    ]
    for device, shape in enumerate(shapes, 200):
        points += [
            (device, float(x), float(y), device, random_time(), random_time())
            for x, y in shape
        ]

    sites = _with_edge_case_rows(rng, _make_points(rng, 90), range(2))
    labels = ("housing", "housing", "retail", "works", "park", "farm", "Farm")
    edits = [
        (
            n,
            random_id(),
            rng.choice(("put", "put", "delete", "PUT", None)),
            *corners,
            random_layer(),
            random_time(),
        )
        for n, corners in enumerate(
            _with_edge_case_rows(rng, _make_rects(rng, 30)[:35], range(4))
        )
    ]
    districts = [
        ("west", -1e6, -1e6, 0.0, 1e6),
        ("east", 1e6, 1e6, 0.0, -1e6),
        ("ward", -20.0, -20.0, 20.0, 20.0),
    ]
    return {
        "geo_points": _with_edge_case_rows(rng, points, range(1, 3)),
        "geo_rects": _with_edge_case_rows(
            rng,
            [(random_id(), *r, random_layer()) for r in _make_rects(rng, 90)],
            range(1, 5),
        ),
        "geo_windows": _with_edge_case_rows(rng, _make_windows(rng), range(1, 5)),
        "rect_edits": edits + edits[:4],
        "sites": [
            (n - 3, x, y, rng.choice((None, *[labels[kind]] * 3)))
            for n, (x, y, kind) in enumerate(sites)
        ],
        "districts": [
            *districts,
            ("speck", -0.01, -0.01, 0.01, 0.01),
            ("empty", 7e6, 0.0, 8e6, 1.0),
        ],
        "point_lines": _make_lines(
            rng, [(f"{random_id():04}", x, y) for x, y, _ in _make_points(rng, 150)]
        ),
        "xy_lines": _make_lines(
            rng, [(x, y) for x, y, kind in _make_points(rng, 500) if kind != 6]
        ),
        "rect_lines": _make_lines(
            rng, [(random_id(), *corners) for corners in _make_rects(rng, 45)]
        ),
        "window_lines": _make_lines(rng, _make_windows(rng)),
        "union_lines": _make_lines(rng, _make_rects(rng, 90)),
        "range_lines": [
            (9, "-500,-500,500,500"),
            (2, "oops"),
            (1, ""),
            (4, "20, -3.0E1,-35.,+.4e2,spare"),
        ],
    }


def make_extreme_value_tables() -> dict[str, list[tuple]]:
    """Generate the edge-case tables plus rows with very large or very small finite coordinates."""
    tables = make_edge_case_tables(2)
    points = [
        (1e18, -1e18),
        (1e18 + 128, -1e18),
        (-3e120, 7.0),
        (2e120, 5e120),
        (1e-100, 3e-101),
        (-1e-100, 1e-99),
    ]
    boxes = [
        (1e18, 1e18, 2e18, 3e18),
        (-1e120, 500.0, 1e120, 501.0),
        (1e-100, 1e-100, 3e-100, 2e-100),
    ]
    tables["geo_points"] += [
        (900 + n, *point, 300 + n // 2, _START, _START)
        for n, point in enumerate(points)
    ]
    tables["sites"] += [(900 + n, *point, "farm") for n, point in enumerate(points[:3])]
    tables["geo_rects"] += [(900 + n, *box, "road") for n, box in enumerate(boxes)]
    tables["geo_windows"] += [
        ("vast", *box) for box in [*boxes, (-1e150, -1e150, 1e150, 1e150)]
    ]
    for name, rows in (("xy_lines", points), ("union_lines", boxes)):
        tables[name] += [
            (10**6 + n, ",".join(map(str, row))) for n, row in enumerate(rows)
        ]
    return tables


def make_single_row_tables() -> dict[str, list[tuple]]:
    """Return tables with one valid row each."""
    return {
        "geo_points": [(1, -1.0, 1.0, 5, _START, _START)],
        "geo_rects": [(1, -2.0, 0.0, 2.0, 2.0, "wall")],
        "geo_windows": [("w", -3.0, -3.0, 3.0, 3.0)],
        "rect_edits": [(1, 1, "delete", None, None, None, None, None, _START)],
        "sites": [(1, 4.0, 4.0, "park")],
        "districts": [("all", -9.0, -9.0, 9.0, 9.0)],
        "point_lines": [(1, "1,1,1")],
        "xy_lines": [(1, "-0,1")],
        "rect_lines": [(1, "1,0,0,1,1")],
        "window_lines": [(1, "w,0,0,2,2")],
        "union_lines": [(1, "0,0,1,1")],
        "range_lines": [(1, "0,0,2,2")],
    }


def make_empty_tables() -> dict[str, list[tuple]]:
    """Return empty tables, except for the single window that a range query requires."""
    return {**dict.fromkeys(SCHEMAS, []), "range_lines": [(1, "0,0,2,2")]}


def write_dataset(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet")
    return str(data_dir)
