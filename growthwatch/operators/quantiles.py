"""Exact order statistics without gathering a column into one task.

Values are first counted per distinct value (partial aggregation), then
range-partitioned and numbered by a running count within each partition plus the
partition's offset, as in ``keys.dense_ids``. Only the one or two rows that hold
the middle ranks reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import nan_to_null
from ..session import materialize
from .keys import default_partitions


def cumulative_counts(df: DataFrame, cols: list[str], num_partitions: int | None = None) -> DataFrame:
    """(column, v, c, cum, n): each column's distinct values, with the count of each, of values <= it, and of all.

    NULL and NaN don't count. All columns share one layout.
    """
    n_parts = num_partitions or default_partitions(df.sparkSession)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(c).cast("double").alias("v")) for c in cols])
    counted = (df.select(F.inline(cells)).where(F.col("v").isNotNull())
               .groupBy("column", "v").agg(F.count(F.lit(1)).alias("c")))
    laid = materialize(counted.repartitionByRange(n_parts, "column", "v")
                       .select("column", "v", "c", F.spark_partition_id().alias("_part")))
    # one row per column and partition: bounded by the partition count
    by_column = Window.partitionBy("column")
    before = by_column.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (laid.groupBy("column", "_part").agg(F.sum("c").alias("_t"))
               .select("column", "_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
                       F.sum("_t").over(by_column).alias("n")))
    running = F.sum("c").over(Window.partitionBy("column", "_part").orderBy("v")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (laid.withColumn("_run", running).join(F.broadcast(offsets), ["column", "_part"])
            .select("column", "v", "c", (F.col("_run") + F.col("_off")).alias("cum"), "n"))


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, int]]:
    """The median of each column (mean of the two middle values for an even count) and the count used."""
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = cumulative_counts(df, cols).where((F.col("cum") >= low) & (F.col("cum") - F.col("c") < high)).collect()
    found = {}
    for column in cols:
        values = sorted((r["v"], r["n"]) for r in middle if r["column"] == column)
        found[column] = ((values[0][0] + values[-1][0]) / 2, int(values[0][1])) if values else (None, 0)
    return found


def exact_median(df: DataFrame, col: str) -> tuple[float | None, int]:
    """The median of one column and the count used."""
    return exact_medians(df, [col])[col]
