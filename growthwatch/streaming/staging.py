"""Structured Streaming jobs over staging exports arriving as files.

All three jobs survive restarts: progress lives in a checkpoint folder, and sinks
are either Spark's exactly-once file sink or ``foreachBatch`` writers that commit
each micro-batch id once to a ``TableLog`` (a replayed batch is skipped), so no
row is lost or written twice however the input is split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import rates as R
from ..functions.dates import month_start
from ..functions.text import nan_to_null
from ..operators.cleaning import usable_reading
from ..schemas import PLACE_COLS, READING_COLS, STAGING
from ..session import materialize
from ..sources.tables import TableLog

STREAM_READING_COLS = ["nik", "tanggal_pengukuran", *[c for c in READING_COLS if c != "tanggal_pengukuran"]]
DOUBLE_READING_COLS = ["berat", "tinggi", "zs_bb_u", "zs_tb_u", "zs_bb_tb"]


def staging_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging rows from Parquet files landing in ``folder``, a path that may be a glob."""
    reader = spark.readStream.schema(STAGING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _canonical(c: str) -> Column:
    """One bit pattern per value, so streaming de-duplication treats NaN = NaN and -0.0 = 0.0."""
    col = F.col(c)
    return F.when(F.isnan(col), F.lit(float("nan"))).when(col == 0, F.lit(0.0)).otherwise(col)


def stream_staging_to_readings(stream: DataFrame, stored_pairs: DataFrame, sink: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append each distinct staging reading whose (nik, date) is not stored yet to a Parquet sink.

    ``stored_pairs`` is a static (nik, tanggal_pengukuran) table. It is frozen once, de-duplicated,
    as a narrow table in the shared folder, so each micro-batch's stateless anti-join reads
    that table instead of re-joining readings to children. The de-duplication state holds one
    key per distinct reading.
    """
    readings = stream.select(*[_canonical(c).alias(c) if c in DOUBLE_READING_COLS else F.col(c)
                               for c in STREAM_READING_COLS])
    pairs = materialize(stored_pairs.select("nik", "tanggal_pengukuran")
                        .where(F.col("tanggal_pengukuran").isNotNull()).distinct())
    fresh = readings.join(pairs, [readings.nik == pairs.nik,
                                  readings.tanggal_pengukuran == pairs.tanggal_pengukuran], "left_anti")
    writer = (fresh.dropDuplicates(STREAM_READING_COLS).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def stored_reading_pairs(children: DataFrame, readings: DataFrame) -> DataFrame:
    """(nik, date) of stored readings, through the child that owns them."""
    return readings.select("balita_id", "tanggal_pengukuran").join(children.select("balita_id", "nik"), "balita_id")


def read_readings_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*STREAM_READING_COLS)


# -- monthly rates --------------------------------------------------------------------------

def monthly_rate_counts(stream: DataFrame) -> DataFrame:
    """Per-month reading count and, per indicator, cases and scored readings (mergeable counts)."""
    usable = stream.where(usable_reading()).withColumns(
        {c: nan_to_null(c) for c in ["zs_bb_u", "zs_tb_u", "zs_bb_tb"]})
    return (usable.groupBy(month_start("tanggal_pengukuran").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), *[c for i in R.INDICATORS for c in R.counts(i)]))


def rates_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select("month", "n_readings",
                         *[R.rate_from(f"{i.key}_k", f"{i.key}_n").alias(i.key) for i in R.INDICATORS])


def stream_monthly_rates(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
                         ) -> StreamingQuery:
    """Keep a table of the four monthly rates up to date as staging rows arrive.

    Month counts are the streaming state (one small row per month); each micro-batch
    republishes the complete per-month table once, keyed by its batch id.
    """
    spark = stream.sparkSession
    log = TableLog(spark, table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id}"
        if log.committed(run) is None:
            log.replace(rates_from_counts(batch), run)

    writer = (monthly_rate_counts(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_rates(spark: SparkSession, table: str) -> DataFrame:
    df = TableLog(spark, table).read()
    if df is None:
        return spark.createDataFrame([], "month date, n_readings bigint, stunting double, wasting double, "
                                         "underweight double, overweight double")
    return df


# -- validation / quarantine ----------------------------------------------------------------

def quarantine_reason() -> Column:
    """The first failing check of a staging row, or 'ok'."""
    nik_ok = F.coalesce((F.length("nik") == 16) & F.col("nik").rlike("^[0-9]{16}$"), F.lit(False))
    measure_bad = F.lit(False)
    for c in ["berat", "tinggi"]:
        v = nan_to_null(c)
        measure_bad = measure_bad | v.isNull() | (v == 0)
    place_null = F.lit(False)
    for c in PLACE_COLS:
        place_null = place_null | F.col(c).isNull()
    return (F.when(~nik_ok, F.lit("nik_format"))
            .when(F.col("tanggal_pengukuran").isNull(), F.lit("no_date"))
            .when(measure_bad, F.lit("bad_measure"))
            .when(place_null, F.lit("null_place"))
            .otherwise(F.lit("ok")))


def stream_quarantine(stream: DataFrame, valid_table: str, quarantine_table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Pass 'ok' rows to the valid table and other rows, with their reason, to the quarantine table."""
    spark = stream.sparkSession
    valid, quarantined = TableLog(spark, valid_table), TableLog(spark, quarantine_table)

    def route(batch: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id}"
        batch = batch.persist()
        try:
            if valid.committed(run) is None:
                valid.append(batch.where(F.col("reason") == "ok").drop("reason"), run)
            if quarantined.committed(run) is None:
                quarantined.append(batch.where(F.col("reason") != "ok"), run)
        finally:
            batch.unpersist()

    writer = (stream.withColumn("reason", quarantine_reason()).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(route))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quarantine_summary(spark: SparkSession, valid_table: str, quarantine_table: str) -> DataFrame:
    """Rows per reason over both sinks."""
    parts = []
    v = TableLog(spark, valid_table).read()
    if v is not None:
        parts.append(v.select(F.lit("ok").alias("reason")))
    q = TableLog(spark, quarantine_table).read()
    if q is not None:
        parts.append(q.select("reason"))
    if not parts:
        return spark.createDataFrame([], "reason string, n_rows bigint")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
