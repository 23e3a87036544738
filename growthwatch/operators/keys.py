"""Dense, repeatable surrogate keys.

``dense_ids`` numbers rows start+1..start+N in a total order without moving every
row to one partition: range-partition on the order, sort within partitions, record
each row's partition and position, write that layout once as a table in the shared
folder (range bounds are sampled, so the layout is frozen before anything reads it
twice), then add each partition's running offset. Only the per-partition counts
(one row per partition) travel to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, scalar


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id, 0 for an empty table (one global aggregate)."""
    return int(scalar(df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")))["m"])


def default_partitions(spark) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def dense_ids(df: DataFrame, order_cols: list[str | Column], id_col: str, start: int = 0,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start+1..start+N in ascending ``order_cols`` (NULLs last).

    The ids do not depend on the input partitioning. Rows that tie on the order get
    distinct ids in an unspecified order, so order by a unique key for repeatable ids.
    """
    spark = df.sparkSession
    n = num_partitions or default_partitions(spark)
    order = [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order_cols]
    cols = df.columns
    laid_out = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .select(*cols, F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_pos")))
    laid_out = materialize(laid_out)
    offsets = (laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_part", "_off"))
    # one row per partition: a size bound fixed by ``n``
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (laid_out.join(F.broadcast(offsets), "_part")
            .select(*cols, (F.lit(start).cast("long") + F.col("_off") + local + 1).alias(id_col)))
