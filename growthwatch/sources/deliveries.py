"""Text deliveries of the health centres, turned into typed staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import is_unreadable, parse_as
from ..schemas import STAGING

KEYS = ["baris_id", "tanggal_terima"]


def typed_rows(deliveries: DataFrame) -> DataFrame:
    """Every row with typed columns, and ``unreadable``: the names of its cells that became NULL."""
    typed = [f for f in STAGING.fields if not isinstance(f.dataType, T.StringType)]
    names = F.array(*[F.when(is_unreadable(f.name, f.dataType), F.lit(f.name)) for f in typed])
    return deliveries.select(*KEYS, *[parse_as(f.name, f.dataType).alias(f.name) for f in STAGING.fields],
                             F.array_compact(names).alias("unreadable"))


def unreadable_cells(rows: DataFrame) -> DataFrame:
    """Number of unreadable cells per delivery and column."""
    return (rows.select("tanggal_terima", F.explode("unreadable").alias("column"))
            .groupBy("tanggal_terima", "column").agg(F.count(F.lit(1)).alias("n_cells")))


def import_deliveries(deliveries: DataFrame, out: str, strict: bool = False) -> DataFrame:
    """Write the typed rows of all deliveries under the new folder ``out`` and return them.

    ``<out>/rows`` holds the rows with an identity number, ``<out>/rejected`` those without,
    as delivered, and ``<out>/unreadable`` the number of unreadable cells per delivery and
    column. An unreadable date or number costs only its cell; with ``strict`` it stops the
    import before anything is returned.
    """
    spark = deliveries.sparkSession
    deliveries.where(F.col("nik").isNull()).write.parquet(f"{out}/rejected")
    typed_rows(deliveries.where(F.col("nik").isNotNull())).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    unreadable_cells(rows).write.parquet(f"{out}/unreadable")
    if strict:
        first = spark.read.parquet(f"{out}/unreadable").orderBy("tanggal_terima", "column").first()
        if first is not None:
            raise ValueError(f"{first['n_cells']} unreadable cells in {first['column']} "
                             f"of the delivery of {first['tanggal_terima']}")
    return rows
