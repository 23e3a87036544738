"""Load deliveries in order of arrival, and show what each one changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.rates import STUNTING, counts, rate_from
from ..operators import cleaning, star
from ..session import writer_lock
from .normalise import Store, normalise_steps

REPORT_SCHEMA = "tanggal_terima date, tbl string, rows_before bigint, rows_added bigint"


def _delivery_days(rows: DataFrame) -> list:
    """Days of arrival in order, a missing day last (one value per delivery)."""
    days = [r[0] for r in rows.select("tanggal_terima").distinct().collect()]
    return sorted(days, key=lambda d: (d is None, d))


def _run_of(run_id: str, day) -> str:
    return f"{run_id}-{day or 'undated'}"


def load_deliveries(store: Store, rows: DataFrame, run_id: str) -> DataFrame:
    """Load the typed ``rows`` of each day as a batch of its own; one row per delivery and table.

    Each batch works on the tables as the one before left them. Started again with the same
    ``run_id`` after a stop, finished steps are skipped and reported as they were.
    """
    report = []
    with writer_lock(store.spark, store.root, run_id):
        for day in _delivery_days(rows):
            batch = rows.where(F.col("tanggal_terima").eqNullSafe(F.lit(day).cast("date")))
            report += [(day, name, before, added)
                       for name, before, added, _ in normalise_steps(store, batch, _run_of(run_id, day), locked=True)]
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def rate_revisions(store: Store, rows: DataFrame, run_id: str) -> DataFrame:
    """Load the deliveries; for each one, the stunting rates it changes, before and after, by month.

    A reading becomes a fact with the delivery that brings it or its child, whichever comes
    later, so one pass over the grown tables gives all states: sums per month and delivery
    are added up in order of arrival.
    """
    load_deliveries(store, rows, run_id)
    days = _delivery_days(rows)

    def with_turn(name: str) -> DataFrame:
        grown = store.table_before(name, _run_of(run_id, days[0]) if days else run_id).withColumn("turn", F.lit(0))
        for turn, day in enumerate(days, 1):
            grown = grown.unionByName(store.added(name, _run_of(run_id, day)).withColumn("turn", F.lit(turn)))
        return grown

    children = with_turn("balita").select("balita_id", F.col("turn").alias("child_turn"))
    facts = cleaning.clean_readings(with_turn("pengukuran")).join(children, "balita_id")
    monthly = (facts.groupBy(month_start("tanggal_pengukuran").alias("month"),
                             F.greatest("turn", "child_turn").alias("turn"))
               .agg(F.count(F.lit(1)).alias("n_added"), *counts(STUNTING)))
    upto = Window.partitionBy("month").orderBy("turn")
    earlier = upto.rowsBetween(Window.unboundedPreceding, -1)

    def rate(window) -> F.Column:
        return rate_from(F.sum("stunting_k").over(window), F.sum("stunting_n").over(window))

    arrived = store.spark.createDataFrame(list(enumerate(days, 1)), "turn int, tanggal_terima date")
    return (monthly.withColumn("rate_before", rate(earlier)).withColumn("rate_after", rate(upto))
            .join(arrived, "turn").select("tanggal_terima", "month", "n_added", "rate_before", "rate_after"))
