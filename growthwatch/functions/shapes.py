"""Polygons in well-known binary, and whether two of them have a point in common."""

from __future__ import annotations

import struct

import numpy as np

#: Points at most so far apart count as one, in the unit of the coordinates.
SAME_POINT = 1e-9
#: Compare at most about so many pairs of border lines at a time.
_PAIRS = 1 << 18
_POLYGON, _COLLECTIONS = 3, (6, 7)


def polygons(shape: bytes | None) -> list[list[np.ndarray]]:
    """The shape's polygons, each a list of rings of points; the first ring is the outline, others are holes.

    Reads polygons, multipolygons and collections in either byte order, with or without
    heights, measures and a coordinate system. Other kinds of shapes have no area. NULL and
    unreadable bytes give no polygons.
    """
    try:
        found, _ = _read(shape or b"", 0)
    except (struct.error, ValueError):
        return []
    return found if all(np.isfinite(ring).all() for polygon in found for ring in polygon) else []


def _read(shape: bytes, at: int) -> tuple[list[list[np.ndarray]], int]:
    order = {0: ">", 1: "<"}.get(shape[at] if at < len(shape) else None)
    if order is None:
        raise ValueError("unknown byte order")
    kind, = struct.unpack_from(f"{order}I", shape, at + 1)
    at += 9 if kind & 0x20000000 else 5
    size = 2 + bool(kind & 0x80000000) + bool(kind & 0x40000000)
    more, kind = divmod(kind & 0x1FFFFFFF, 1000)
    size += (0, 1, 1, 2)[more] if more < 4 else 0
    if kind != _POLYGON and kind not in _COLLECTIONS:
        raise ValueError("no polygon")
    count, = struct.unpack_from(f"{order}I", shape, at)
    at, found = at + 4, []
    for _ in range(count):
        if kind in _COLLECTIONS:
            part, at = _read(shape, at)
            found += part
            continue
        points, = struct.unpack_from(f"{order}I", shape, at)
        ring = np.frombuffer(shape, f"{order}f8", points * size, at + 4).reshape(points, size)[:, :2]
        at += 4 + points * size * 8
        if points:
            found.append(ring.astype(float))
    return (found if kind in _COLLECTIONS else [found] if found else []), at


def bounds(shape: bytes | None) -> tuple[float, float, float, float] | None:
    """Smallest and largest coordinates (x, y, x, y); None if the shape covers nothing."""
    points = [ring for polygon in polygons(shape) for ring in polygon]
    return (*np.concatenate(points).min(0), *np.concatenate(points).max(0)) if points else None


def _lines(shape: list[list[np.ndarray]], box: np.ndarray) -> np.ndarray:
    """The border lines (x, y, x, y) that reach into a box."""
    found = np.concatenate([np.hstack((ring, np.roll(ring, -1, 0))) for polygon in shape for ring in polygon])
    low, high = np.minimum(found[:, :2], found[:, 2:]), np.maximum(found[:, :2], found[:, 2:])
    return found[((low <= box[2:] + SAME_POINT) & (high >= box[:2] - SAME_POINT)).all(1)]


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def _near(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether points lie on lines, or next to them."""
    line, way = end - start, point - start
    length = (line ** 2).sum(-1)
    share = np.clip((way * line).sum(-1) / np.where(length > 0, length, 1), 0, 1)
    return ((way - share[..., None] * line) ** 2).sum(-1) <= SAME_POINT ** 2


def _borders_meet(a: np.ndarray, b: np.ndarray) -> bool:
    for i in range(0, len(a), max(1, _PAIRS // max(1, len(b)))):
        a0, a1 = a[i:i + max(1, _PAIRS // max(1, len(b))), None, :2], a[i:i + max(1, _PAIRS // max(1, len(b))), None, 2:]
        b0, b1 = b[None, :, :2], b[None, :, 2:]
        apart_a = _cross(a1 - a0, b0 - a0) * _cross(a1 - a0, b1 - a0) < 0
        apart_b = _cross(b1 - b0, a0 - b0) * _cross(b1 - b0, a1 - b0) < 0
        if ((apart_a & apart_b) | _near(a0, b0, b1) | _near(a1, b0, b1) | _near(b0, a0, a1) | _near(b1, a0, a1)).any():
            return True
    return False


def _inside(point: np.ndarray, polygon: list[np.ndarray]) -> bool:
    """Whether a line from the point to the right crosses the polygon's rings an odd number of times."""
    crossings = 0
    for ring in polygon:
        start, end = ring, np.roll(ring, -1, 0)
        over = (start[:, 1] > point[1]) != (end[:, 1] > point[1])
        start, end = start[over], end[over]
        crossings += int((start[:, 0] + (point[1] - start[:, 1]) / (end[:, 1] - start[:, 1]) * (end[:, 0] - start[:, 0]) > point[0]).sum())
    return crossings % 2 == 1


def have_common_point(a: bytes | None, b: bytes | None) -> bool:
    """Whether two areas, borders included and holes left out, touch, overlap or lie one inside the other."""
    first, second = polygons(a), polygons(b)
    if not first or not second:
        return False
    boxes = [np.concatenate((r.min(0), r.max(0))) for r in (np.concatenate([r for p in s for r in p]) for s in (first, second))]
    if _borders_meet(_lines(first, boxes[1]), _lines(second, boxes[0])):
        return True
    # the borders are apart, so every polygon lies wholly inside or outside of each other one
    return any(_inside(p[0][0], q) or _inside(q[0][0], p) for p in first for q in second)
