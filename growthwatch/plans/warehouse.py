"""The daily warehouse refresh and its incremental variant.

``refresh_warehouse``: snapshot the three source tables to CSV, clean them into
three cleaned tables, build the star schema from those, and publish the six
warehouse tables. Every output is a new folder committed to a ``TableLog``; a
run with the same id skips outputs it already committed, so a stopped run can be
restarted, and two runs on unchanged inputs give identical tables because every
id is derived from the data (source ids, first appearance, ascending order).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import cleaning, star
from ..schemas import BALITA, LOKASI, PENGUKURAN, STAR_SCHEMAS
from ..session import writer_lock
from ..sources.csv import latest_exports, read_csv, read_csv_tolerant, replace_exports, snapshot_tables
from ..sources.tables import Sources, TableLog
from .normalise import normalise_batch

STAR_ORDER = ["dim_date", "dim_lokasi", "dim_pengukuran", "dim_status", "dim_balita", "fact_gizi"]
# cleaned children remember whether a birth size was filled from a median
CLEAN_SCHEMAS = {"clean_lokasi": LOKASI, "clean_balita": StructType([*BALITA.fields]).add("_imputed", "boolean"),
                 "clean_pengukuran": PENGUKURAN}


class Warehouse:
    """Published tables under one folder: ``clean/<name>`` and ``star/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, TableLog] = {}

    def log(self, name: str) -> TableLog:
        if name not in self._logs:
            if name in CLEAN_SCHEMAS:
                self._logs[name] = TableLog(self.spark, f"{self.root}/clean/{name}", CLEAN_SCHEMAS[name])
            else:
                self._logs[name] = TableLog(self.spark, f"{self.root}/star/{name}", STAR_SCHEMAS[name])
        return self._logs[name]

    def n_rows(self, name: str) -> int:
        return self.log(name).n_rows()

    def table(self, name: str) -> DataFrame:
        df = self.log(name).read()
        if df is None:
            raise FileNotFoundError(f"warehouse table {name} has not been published")
        return df

    def star(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in STAR_ORDER}

    def publish(self, name: str, build, run_id: str) -> dict:
        """Replace a table with ``build()`` unless this run already published it."""
        log = self.log(name)
        done = log.committed(run_id)
        return done if done is not None else log.replace(build(), run_id)

    def publish_children(self, children: DataFrame, run_id: str) -> None:
        """Publish the child dimension from cleaned, flagged children.

        It is kept in two parts: rows whose birth sizes were given never change, rows filled
        from the medians change whenever a median moves.
        """
        if self.log("dim_balita").committed(run_id) is None:
            self.log("dim_balita").commit_parts({part: ("replace", df) for part, df in _child_parts(children).items()}, run_id)

    def counts(self) -> DataFrame:
        rows = [(n, self.n_rows(n)) for n in STAR_ORDER]
        return self.spark.createDataFrame(rows, "tbl string, n_rows bigint")


def _child_parts(children: DataFrame) -> dict[str, DataFrame]:
    return {"given": star.build_dim_balita(children.where(~F.col("_imputed"))),
            "imputed": star.build_dim_balita(children.where("_imputed"))}


def build_star(clean_places: DataFrame, clean_children: DataFrame, clean_readings: DataFrame) -> dict:
    """The six star tables as lazy builders (dim_status and fact_gizi share one status table)."""
    known = star.known_readings(clean_readings, clean_children)
    cache: dict[str, DataFrame] = {}

    def dim_status() -> DataFrame:
        if "dim_status" not in cache:
            cache["dim_status"] = star.build_dim_status(known)
        return cache["dim_status"]

    return {
        "dim_date": lambda: star.build_dim_date(clean_readings),
        "dim_lokasi": lambda: star.build_dim_lokasi(clean_places),
        "dim_pengukuran": lambda: star.build_dim_pengukuran(clean_readings),
        "dim_status": dim_status,
        "dim_balita": lambda: star.build_dim_balita(clean_children),
        "fact_gizi": lambda: star.build_fact_gizi(known, dim_status()),
    }


def refresh_warehouse(spark: SparkSession, src: Sources, root: str, run_id: str) -> DataFrame:
    """Extract, clean, build and publish the six star tables; one row per table with its row count."""
    with writer_lock(spark, root, run_id):
        return _refresh(spark, src, root, run_id)


def _refresh(spark: SparkSession, src: Sources, root: str, run_id: str) -> DataFrame:
    wh = Warehouse(spark, root)
    tables = {"lokasi": src.lokasi, "pengukuran": src.pengukuran, "balita": src.balita}
    snaps = TableLog(spark, f"{wh.root}/snapshots")
    if snaps.committed(run_id) is None:
        snapshot_tables(spark, tables, f"{wh.root}/snapshots/{run_id}-{uuid.uuid4().hex[:12]}")
        snaps.record("append", f"{wh.root}/snapshots", run_id, 3)

    wh.publish("clean_lokasi", lambda: cleaning.clean_locations(src.lokasi), run_id)
    wh.publish("clean_balita", lambda: cleaning.clean_children(src.balita, flag_imputed=True), run_id)
    wh.publish("clean_pengukuran", lambda: cleaning.clean_readings(src.pengukuran), run_id)

    builders = build_star(wh.table("clean_lokasi"), wh.table("clean_balita"), wh.table("clean_pengukuran"))
    dim_status_log = wh.log("dim_status")
    for name in STAR_ORDER:
        if name == "dim_balita":
            wh.publish_children(wh.table("clean_balita"), run_id)
        elif name == "fact_gizi":
            # the fact must use the published status ids, so read them back
            published = dim_status_log.read()
            clean_children, clean_readings = wh.table("clean_balita"), wh.table("clean_pengukuran")
            known = star.known_readings(clean_readings, clean_children)
            wh.publish(name, lambda: star.build_fact_gizi(known, published), run_id)
        else:
            wh.publish(name, builders[name], run_id)
    return wh.counts()


def monthly_trend_from(wh: Warehouse) -> DataFrame:
    from .facts import facts_from_warehouse
    from .reports import monthly_trend

    return monthly_trend(facts_from_warehouse(wh.star()))


def load_csv_table(spark: SparkSession, csv_path: str, table_folder: str, schema, run_id: str,
                   tolerant: bool = False) -> DataFrame:
    """Load a headed CSV into a table, creating it when absent and replacing its rows otherwise.

    Types come from ``schema`` (text stays text, so identity numbers keep leading zeros). An
    unreadable date or number stops the load, or costs only its cell if ``tolerant``.
    """
    log = TableLog(spark, table_folder, schema)
    if log.committed(run_id) is None:
        rows = read_csv_tolerant(spark, csv_path, schema).drop("unreadable") if tolerant else read_csv(spark, csv_path, schema)
        log.replace(rows, run_id)
    return log.read()


def export_report(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Export a small report as one headed CSV file in place of its last export; return it read back."""
    replace_exports(spark, {name: df}, folder, single_file=True)
    return read_csv(spark, f"{latest_exports(spark, folder)}/{name}.csv", df.schema)


def incremental_refresh(spark: SparkSession, store, batch_run: str, root: str, run_id: str) -> DataFrame:
    """Bring a published star up to date with one loaded batch, touching only what changed.

    New places and readings are cleaned and appended; the child tables are republished
    because the birth-size medians move with every new child; dates, status triples and
    facts are appended when their ids can only grow. When an earlier reading becomes a
    fact (its child arrived late) or the first-appearance order of status triples
    changes, the fact and status tables are rebuilt instead, so the result always equals
    a full refresh of the grown tables.
    """
    with writer_lock(spark, root, run_id):
        return _incremental(spark, store, batch_run, root, run_id)


def load_and_refresh(spark: SparkSession, store, staging: DataFrame, root: str, run_id: str) -> DataFrame:
    """Publish the star of the stored tables, load a batch, and bring the star up to date.

    One run from start to end: stopped anywhere, a call with the same ``run_id`` does what is left.
    """
    with writer_lock(spark, root, run_id):
        _refresh(spark, store.sources(), root, f"{run_id}-before")
        normalise_batch(store, staging, run_id)
        return _incremental(spark, store, run_id, root, f"{run_id}-after")


def _incremental(spark: SparkSession, store, batch_run: str, root: str, run_id: str) -> DataFrame:
    wh = Warehouse(spark, root)
    new_places = store.added("lokasi", batch_run)
    new_children = store.added("balita", batch_run)
    new_readings = store.added("pengukuran", batch_run)

    def append_once(name: str, df: DataFrame) -> None:
        log = wh.log(name)
        if log.committed(run_id) is None:
            log.append(df, run_id)

    clean_new_places = cleaning.clean_locations(new_places)
    clean_new_readings = cleaning.clean_readings(new_readings)
    append_once("clean_lokasi", clean_new_places)
    append_once("clean_pengukuran", clean_new_readings)
    _refresh_children(wh, store, batch_run, new_children, run_id)

    old_dates = wh.table("dim_date") if wh.log("dim_date").committed(run_id) is None else None
    if old_dates is not None:
        dates = star.build_dim_date(clean_new_readings).join(old_dates.select("date_id"), "date_id", "left_anti")
        append_once("dim_date", dates)
    append_once("dim_lokasi", star.build_dim_lokasi(clean_new_places))
    append_once("dim_pengukuran", star.build_dim_pengukuran(clean_new_readings))

    if wh.log("fact_gizi").committed(run_id) is None:
        _refresh_facts(spark, wh, clean_new_readings, new_children, run_id)
    return wh.counts()


def _refresh_children(wh: Warehouse, store, batch_run: str, new_children: DataFrame, run_id: str) -> None:
    """Append new children; rewrite the imputed part only when a birth-size median moved."""
    from ..operators.quantiles import exact_medians

    if wh.log("dim_balita").committed(run_id) is not None:
        return
    cols = ["bb_lahir", "tb_lahir"]
    before = exact_medians(store.table("balita", exclude_run=batch_run), cols)
    after = exact_medians(store.table("balita"), cols)
    medians = (after["bb_lahir"][0], after["tb_lahir"][0])
    wh.publish("clean_balita", lambda: cleaning.clean_children(store.table("balita"), medians=medians, flag_imputed=True), run_id)
    new = _child_parts(cleaning.clean_children(new_children, medians=medians, flag_imputed=True))
    imputed = "append", new["imputed"]
    if any(before[c][0] != after[c][0] for c in cols):
        imputed = "replace", _child_parts(wh.table("clean_balita"))["imputed"]
    wh.log("dim_balita").commit_parts({"given": ("append", new["given"]), "imputed": imputed}, run_id)


def _refresh_facts(spark, wh: Warehouse, clean_new_readings: DataFrame, new_children: DataFrame,
                   run_id: str) -> None:
    from ..operators.keys import dense_ids, max_id

    clean_children = wh.table("clean_balita")
    all_clean = wh.table("clean_pengukuran")
    old_fact = wh.table("fact_gizi")
    old_status = wh.table("dim_status")
    # earlier readings that only now meet their child
    late_known = (all_clean.join(clean_new_readings.select("pengukuran_id"), "pengukuran_id", "left_anti")
                  .join(new_children.select("balita_id"), "balita_id", "left_semi")
                  .join(old_fact.select("pengukuran_id"), "pengukuran_id", "left_anti"))
    new_known = star.known_readings(clean_new_readings, clean_children)
    max_old = max_id(old_fact, "pengukuran_id")
    min_new = new_known.agg(F.min("pengukuran_id").alias("m")).first()["m"]
    appendable = late_known.limit(1).count() == 0 and (min_new is None or min_new > max_old)
    if not appendable:
        known = star.known_readings(all_clean, clean_children)
        wh.publish("dim_status", lambda: star.build_dim_status(known), run_id)
        wh.publish("fact_gizi", lambda: star.build_fact_gizi(known, wh.table("dim_status")), run_id)
        return
    keys = list(zip(star.TRIPLE, star.STATUS_COLS))
    firsts = new_known.groupBy(*star.TRIPLE).agg(F.min("pengukuran_id").alias("_first"))
    unseen = firsts.join(old_status, [firsts[a].eqNullSafe(old_status[b]) for a, b in keys], "left_anti")
    if wh.log("dim_status").committed(run_id) is None:
        numbered = dense_ids(unseen, ["_first"], "status_gizi_id", start=max_id(old_status, "status_gizi_id"))
        wh.log("dim_status").append(
            numbered.select("status_gizi_id", *[F.col(a).alias(b) for a, b in keys]), run_id)
    facts = star.build_fact_gizi(new_known, wh.table("dim_status"), with_fact_id=False)
    facts = dense_ids(facts, ["pengukuran_id"], "fact_id", start=max_id(old_fact, "fact_id"))
    wh.log("fact_gizi").append(facts.select(*STAR_SCHEMAS["fact_gizi"].fieldNames()), run_id)
