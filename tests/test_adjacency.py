"""Neighbouring areas: made-up shapes with known answers, and random ones against a finely sampled picture."""

import itertools
import random
import struct

import pytest

from growthwatch.functions.shapes import bounds, have_common_point, polygons
from growthwatch.operators.adjacency import neighbouring_areas


def wkb(*parts, order="<", height=False):
    """Well-known binary of polygons given as lists of rings."""
    mark = b"\x01" if order == "<" else b"\x00"

    def polygon(rings):
        out = mark + struct.pack(f"{order}II", 1003 if height else 3, len(rings))
        for ring in rings:
            out += struct.pack(f"{order}I", len(ring))
            out += b"".join(struct.pack(f"{order}{'ddd' if height else 'dd'}", *p, *([7.0] * height)) for p in ring)
        return out

    return polygon(parts[0]) if len(parts) == 1 else mark + struct.pack(f"{order}II", 6, len(parts)) + b"".join(map(polygon, parts))


def square(x, y, size=1.0):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


A = square(0, 0)
CASES = [
    ("side", [A], [square(1, 0)], True), ("part of a side", [A], [square(1, 0.4, 0.3)], True),
    ("corner", [A], [square(1, 1)], True), ("overlap", [A], [square(0.5, 0.5)], True), ("apart", [A], [square(1.001, 0)], False),
    ("nearly one point", [A], [square(1 + 5e-10, 0)], True), ("inside", [square(0, 0, 9)], [square(4, 4)], True),
    ("in a hole", [square(0, 0, 9), square(2, 2, 5)], [square(4, 4)], False),
    ("fills the hole", [square(0, 0, 9), square(2, 2, 5)], [square(2, 2, 5)], True),
    ("cross without corners inside", [[(0, 1), (3, 1), (3, 2), (0, 2), (0, 1)]], [[(1, 0), (2, 0), (2, 3), (1, 3), (1, 0)]], True),
    ("corner on a side", [A], [[(1, 0.5), (2, 0), (2, 1), (1, 0.5)]], True), ("open ring", [A[:-1]], [square(-1, 0.2, 1)[:-1]], True),
]


@pytest.mark.parametrize("name, a, b, expected", CASES, ids=[c[0] for c in CASES])
def test_known_cases(name, a, b, expected):
    backwards = [ring[::-1] for ring in b]
    for x, y in ((wkb(a), wkb(b)), (wkb(b, order=">"), wkb(a, height=True)), (wkb(a), wkb(backwards)),
                 (wkb(a), wkb([square(50, 50)], b))):
        assert have_common_point(x, y) == expected


def test_unreadable_shapes_cover_nothing():
    whole = wkb([A])
    for bad in (None, b"", b"\x01", whole[:-3], b"\x07" + whole[1:], b"junk", wkb([[(float("nan"), 1.0)] * 4]),
                struct.pack("<BIdd", 1, 1, 0.5, 0.5), struct.pack("<BII", 1, 3, 0)):
        assert polygons(bad) == [] and bounds(bad) is None and not have_common_point(bad, whole)


def test_random_rectangles_of_all_sizes(spark):
    draw, boxes = random.Random(4), []
    for i in range(150):
        w, h = (2 ** draw.randint(0, 6) if i else 500 for _ in range(2))  # the first covers most others
        x, y = (draw.randint(-120, 120) if i else -100 for _ in range(2))
        boxes.append((f"v{i // 2:03}", x, y, w, h))  # two shapes for each area
    rows = [(v, wkb([[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]])) for v, x, y, w, h in boxes]
    rows += [rows[3], (None, rows[0][1]), ("none", None), ("bad", b"\x01\x02")]
    want = {tuple(sorted((a[0], b[0]))) for a, b in itertools.combinations(boxes, 2) if a[0] != b[0]
            and max(a[1], b[1]) <= min(a[1] + a[3], b[1] + b[3]) and max(a[2], b[2]) <= min(a[2] + a[4], b[2] + b[4])}
    df = spark.createDataFrame(rows, "gid string, geom binary").repartition(3)
    got = neighbouring_areas(df, "gid", "geom").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert neighbouring_areas(df.limit(0), "gid", "geom").count() == 0
