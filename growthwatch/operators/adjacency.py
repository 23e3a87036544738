"""Which village areas border each other."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shapes import SAME_POINT, bounds, have_common_point
from ..session import materialize, scalar


def _boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bounds of each shape; shapes that cover nothing go."""
    for batch in batches:
        found = [bounds(shape) for shape in batch.column("shape").to_pylist()]
        kept = batch.filter(pa.array([box is not None for box in found]))
        sides = zip(*(box for box in found if box)) if kept.num_rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(s, pa.float64()) for s in sides)],
                                         ["area", "shape", "x0", "y0", "x1", "y1"])


def _touching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("shape_a").to_pylist(), batch.column("shape_b").to_pylist())
        yield batch.filter(pa.array([have_common_point(a, b) for a, b in pairs], pa.bool_())).select(["area_a", "area_b"])


def _cells(low: str, high: str, level: Column) -> Column:
    """Numbers of the grid's rows or columns between two coordinates."""
    def cell(side: Column) -> Column:
        return F.floor(side / F.pow(F.lit(2.0), level))

    return F.explode(F.sequence(cell(F.col(low) - SAME_POINT), cell(F.col(high) + SAME_POINT)))


def _in_grid(boxes: DataFrame, level: Column) -> DataFrame:
    return (boxes.withColumn("level", level).withColumn("column", _cells("x0", "x1", F.col("level")))
            .withColumn("row", _cells("y0", "y1", F.col("level"))))


def neighbouring_areas(shapes: DataFrame, area: str, shape: str) -> DataFrame:
    """Pairs of areas (area_a before area_b) that have at least one point in common.

    An area is what the polygons of all its rows cover. Rows without an area's name don't
    count, nor do shapes that are NULL or unreadable.

    Shapes are compared only if their bounding boxes overlap. Each box lies in a grid whose cells
    are as wide as the box, so it covers at most nine of them, and is looked for there and in
    all coarser grids in use. So one huge area among many small ones costs no more than others.
    """
    told = (shapes.select(F.col(area).alias("area"), F.col(shape).alias("shape"))
            .where(F.col("area").isNotNull() & F.col("shape").isNotNull()).distinct())
    kind = dict(told.dtypes)["area"]
    boxes = told.mapInArrow(_boxes, f"area {kind}, shape binary, x0 double, y0 double, x1 double, y1 double")
    boxes = materialize(boxes.withColumn("id", F.monotonically_increasing_id()))
    wide = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(4 * SAME_POINT))
    sized = boxes.drop("shape").withColumn("size", F.ceil(F.log2(wide)).cast("int"))
    widest = scalar(sized.agg(F.max("size")))[0]
    homes = _in_grid(sized, F.col("size"))
    seekers = _in_grid(sized, F.explode(F.sequence("size", F.lit(widest).cast("int"))))
    overlap = (F.greatest("s.x0", "h.x0") <= F.least("s.x1", "h.x1") + SAME_POINT) & (
        F.greatest("s.y0", "h.y0") <= F.least("s.y1", "h.y1") + SAME_POINT)
    pairs = (seekers.alias("s").join(homes.alias("h"), ["level", "column", "row"])
             .where((F.col("s.area") != F.col("h.area")) & overlap)
             .select(F.least("s.id", "h.id").alias("id_a"), F.greatest("s.id", "h.id").alias("id_b")).distinct())
    for side in "ab":
        pairs = pairs.join(boxes.select(F.col("id").alias(f"id_{side}"), F.col("area").alias(f"area_{side}"),
                                        F.col("shape").alias(f"shape_{side}")), f"id_{side}")
    found = pairs.select("area_a", "area_b", "shape_a", "shape_b").mapInArrow(_touching, f"area_a {kind}, area_b {kind}")
    return found.select(F.least("area_a", "area_b").alias("area_a"), F.greatest("area_a", "area_b").alias("area_b")).distinct()
