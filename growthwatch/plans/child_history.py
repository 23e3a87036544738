"""Every version of a child's record, with the time it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import nan_to_null, null_if_marker
from ..schemas import BALITA
from ..sources.tables import TableLog

ATTRIBUTES = ["nama", "jk", "tgl_lahir", "bb_lahir", "tb_lahir", "nama_ortu", "desa_kel"]
_KINDS = {f.name: f.dataType for f in BALITA.fields} | {"desa_kel": T.StringType()}
HISTORY = T.StructType([
    T.StructField("nik", T.StringType()), T.StructField("version", T.IntegerType()),
    *(T.StructField(c, _KINDS[c]) for c in ATTRIBUTES),
    T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


def _given(c: str) -> Column:
    """The attribute, or NULL where it is missing."""
    if isinstance(_KINDS[c], T.StringType):
        return null_if_marker(c)
    return nan_to_null(c) if isinstance(_KINDS[c], T.DoubleType) else F.col(c)


def stored_records(children: DataFrame, places: DataFrame) -> DataFrame:
    """The first version of each stored child: its record of smallest id, with the village's name."""
    first = (children.where(F.col("nik").isNotNull()).groupBy("nik")
             .agg(F.min_by(F.struct(*(c for c in ATTRIBUTES if c != "desa_kel"), "lokasi_id"), "balita_id").alias("r"))
             .select("nik", "r.*").join(places.select("lokasi_id", "desa_kel"), "lokasi_id", "left"))
    return first.select("nik", F.lit(1).alias("version"), *(_given(c).alias(c) for c in ATTRIBUTES),
                        F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))


def delivered_values(rows: DataFrame) -> DataFrame:
    """What each delivery says about a child: for every attribute its last row (by ``baris_id``) that has it.

    One row per child and delivery, combined before anything is ordered.
    """
    last = [F.max_by(_given(c), F.when(_given(c).isNotNull(), F.col("baris_id"))).alias(c) for c in ATTRIBUTES]
    return rows.where(F.col("nik").isNotNull() & F.col("tanggal_terima").isNotNull()).groupBy("nik", "tanggal_terima").agg(*last)


def next_versions(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The ``current`` versions of the delivered children with their end, and those that follow.

    A missing value changes nothing. A version begins where an attribute differs from the one before, or with a new child.
    """
    known = current.select("nik", "version", *ATTRIBUTES, "valid_from", F.lit(None).cast("date").alias("arrived"))
    told = delivered.select("nik", F.lit(None).cast("int").alias("version"), *ATTRIBUTES,
                            F.col("tanggal_terima").alias("valid_from"), F.col("tanggal_terima").alias("arrived"))
    child = Window.partitionBy("nik").orderBy(F.col("arrived").asc_nulls_first())
    upto = child.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = known.union(told).withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in ATTRIBUTES})
    state = F.struct(*ATTRIBUTES)
    new = F.row_number().over(child) == 1
    states = states.withColumn("begins", new | ~F.lag(state).over(child).eqNullSafe(state)).where("begins")
    first = F.first(F.coalesce("version", F.lit(1))).over(upto)
    return states.select("nik", (first + F.row_number().over(child) - 1).alias("version"), *ATTRIBUTES, "valid_from",
                         F.lead("valid_from").over(child).alias("valid_to"))


class ChildHistory:
    """The history table under one folder.

    Ended versions are only ever added to; current ones are replaced with each addition. Both
    change in one commit.
    """

    def __init__(self, spark, folder: str):
        self.log = TableLog(spark, folder, HISTORY)

    def start(self, children: DataFrame, places: DataFrame) -> None:
        """Begin with the stored children, unless the table exists."""
        if not self.log.exists():
            self.log.commit_parts({"current": ("replace", stored_records(children, places))}, "stored")

    def add(self, rows: DataFrame) -> None:
        """Apply the typed delivery ``rows`` of all days after the last one applied, in order of arrival.

        Days up to that one count as applied, so adding a delivery again changes nothing.
        """
        days = rows.agg(F.max("tanggal_terima")).first()[0]
        applied = max((e["run_id"] for e in self.log.entries() if e["run_id"] != "stored"), default=None)
        if days is None or (applied is not None and str(days) <= applied):
            return
        delivered = delivered_values(rows if applied is None else rows.where(F.col("tanggal_terima") > F.lit(applied).cast("date")))
        current = self.table().where("valid_to is null")
        touched = delivered.select("nik").distinct()
        changed = next_versions(current.join(touched, "nik", "left_semi"), delivered)
        same = current.join(touched, "nik", "left_anti").select(*HISTORY.names)
        self.log.commit_parts({"ended": ("append", changed.where("valid_to is not null")),
                               "current": ("replace", same.unionByName(changed.where("valid_to is null")))}, str(days))

    def table(self) -> DataFrame:
        return self.log.read()
