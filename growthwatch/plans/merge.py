"""Merge child records that belong to one child."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import nan_to_null, null_if_marker
from ..schemas import BALITA, PENGUKURAN
from .analytics import child_identity_clusters


def _present(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return null_if_marker(field.name).isNotNull()
    return (nan_to_null(field.name) if isinstance(field.dataType, T.DoubleType) else F.col(field.name)).isNotNull()


def merge_duplicate_children(children: DataFrame, readings: DataFrame, out: str) -> DataFrame:
    """One row per child, with the number of records merged into it and of its readings.

    A merged child has its cluster's id, and in each column the value of the record with the
    smallest id that has one. Readings move to the merged child, and those that then agree in
    everything but their id are kept once. Writes ``<out>/balita``, ``<out>/pengukuran`` and
    ``<out>/ids`` (old_id, new_id); ``out`` must be new.
    """
    spark = children.sparkSession
    (child_identity_clusters(children).select(F.col("balita_id").alias("old_id"), F.col("cluster_id").alias("new_id"))
     .write.parquet(f"{out}/ids"))
    ids = spark.read.parquet(f"{out}/ids")

    values = [f for f in BALITA.fields if f.name != "balita_id"]
    first = [F.min(F.when(_present(f), F.struct("balita_id", f.name)))[f.name].alias(f.name) for f in values]
    (children.join(ids, F.col("balita_id") == F.col("old_id")).groupBy("new_id")
     .agg(*first, F.count(F.lit(1)).alias("n_records")).withColumnRenamed("new_id", "balita_id")
     .write.parquet(f"{out}/balita"))

    rest = [f.name for f in PENGUKURAN.fields if f.name != "pengukuran_id"]
    moved = (readings.join(ids, F.col("balita_id") == F.col("old_id"), "left")
             .withColumn("balita_id", F.coalesce("new_id", "balita_id")))
    (moved.groupBy(*rest).agg(F.min("pengukuran_id").alias("pengukuran_id")).select(*PENGUKURAN.names)
     .write.parquet(f"{out}/pengukuran"))

    n_readings = (spark.read.parquet(f"{out}/pengukuran").groupBy("balita_id")
                  .agg(F.count(F.lit(1)).alias("n_readings")))
    return (spark.read.parquet(f"{out}/balita").join(n_readings, "balita_id", "left")
            .select(*BALITA.names, "n_records", F.coalesce("n_readings", F.lit(0)).alias("n_readings")))
