"""Runnable jobs: each takes a SparkSession and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``operators`` (table-level steps), ``plans`` (reports and pipelines),
``sources`` (readers and writers) and ``streaming``.

Jobs that keep tables take ``out``, the folder these live in: call them again with the
same folder to replace the warehouse, to load a further batch or to resume a stream.
``run_id`` names one run. A run that stopped part way holds the folder until it is called
again with its id, and then does only what is left. Without ``out``, each call takes a new
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import adjacency, cleaning, constraints, ingest, quality, star
from .plans import analytics, bundle, child_history, deliveries, merge, normalise, reports, warehouse
from .plans.facts import facts_from_sources
from .schemas import BALITA, PENGUKURAN
from .session import work_dir
from .sources import boundaries
from .sources import csv as csv_io
from .sources.deliveries import import_deliveries as typed_deliveries
from .sources.tables import Sources
from .streaming import staging as streams


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


# -- cleaning -------------------------------------------------------------------------------

def clean_children(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_children(_src(spark, folder).balita)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_readings(_src(spark, folder).pengukuran)


def clean_locations(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_locations(_src(spark, folder).lokasi)


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sentinel_to_null(_src(spark, folder).balita)


def drop_invalid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_invalid_readings(_src(spark, folder).pengukuran)


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return cleaning.fill_unknown(s.balita, s.lokasi)


def birth_medians(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.birth_medians(_src(spark, folder).balita)


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.title_case_names(_src(spark, folder).balita)


def normalize_parent_slash(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_parent_slash(_src(spark, folder).balita)


# -- reports --------------------------------------------------------------------------------

def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(facts_from_sources(_src(spark, folder)))


def kpi_stunting(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_stunting(facts_from_sources(_src(spark, folder)))


def kpi_wasting(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_wasting(facts_from_sources(_src(spark, folder)))


def kpi_underweight(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_underweight(facts_from_sources(_src(spark, folder)))


def kpi_overweight(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_overweight(facts_from_sources(_src(spark, folder)))


def kpi_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_all_periods(facts_from_sources(_src(spark, folder)))


def kpi_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_latest_month(facts_from_sources(_src(spark, folder)))


def percent_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.percent_labels(facts_from_sources(_src(spark, folder)))


def prevalence_by_village(spark: SparkSession, folder: str) -> DataFrame:
    return reports.prevalence_by_village(facts_from_sources(_src(spark, folder), places=True))


def select_measures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.select_measures(facts_from_sources(_src(spark, folder), places=True))


def readings_by_village(spark: SparkSession, folder: str) -> DataFrame:
    return reports.readings_by_village(facts_from_sources(_src(spark, folder), places=True))


def children_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return reports.children_by_sex(facts_from_sources(_src(spark, folder), sex=True))


def status_counts_bb_tb(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_counts_bb_tb(facts_from_sources(_src(spark, folder)))


def status_counts_bb_u(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_counts_bb_u(facts_from_sources(_src(spark, folder)))


def status_counts_tb_u(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_counts_tb_u(facts_from_sources(_src(spark, folder)))


def stunting_by_boundary(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return reports.stunting_by_boundary(facts_from_sources(s, places=True), s.batas_desa)


def case_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.case_count_distribution(facts_from_sources(_src(spark, folder), places=True))


def period_domain(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_domain(facts_from_sources(_src(spark, folder)))


def date_range_flag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_range_flag(facts_from_sources(_src(spark, folder)))


# -- loads ----------------------------------------------------------------------------------

def _store(spark: SparkSession, folder: str, out: str | None = None):
    return normalise.Store(spark, out or work_dir(spark, "store"), _src(spark, folder))


def _new_run() -> str:
    return uuid.uuid4().hex[:12]


def load_locations(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    normalise.normalise_steps(store, store.base.dataset, "batch", upto="lokasi")
    return store.added("lokasi", "batch")


def load_children(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    normalise.normalise_steps(store, store.base.dataset, "batch", upto="balita")
    return store.added("balita", "batch")


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    normalise.normalise_steps(store, store.base.dataset, "batch", upto="pengukuran")
    return store.added("pengukuran", "batch")


def normalise_batch(spark: SparkSession, folder: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    store = _store(spark, folder, out)
    return normalise.normalise_batch(store, store.base.dataset, run_id or _new_run())


def normalise_late_batch(spark: SparkSession, folder: str, out: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    store = _store(spark, folder, out)
    return normalise.normalise_late_batch(store, store.base.dataset, store.base["dataset_late"], run_id or _new_run())


def late_batch_effect(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    normalise.normalise_late_batch(store, store.base.dataset, store.base["dataset_late"])
    return normalise.late_batch_effect(store)


def import_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return typed_deliveries(_src(spark, folder)["kiriman"], work_dir(spark, "deliveries"))


def load_deliveries(spark: SparkSession, folder: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    return deliveries.load_deliveries(_store(spark, folder, out), import_deliveries(spark, folder), run_id or _new_run())


def rate_revisions(spark: SparkSession, folder: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    return deliveries.rate_revisions(_store(spark, folder, out), import_deliveries(spark, folder), run_id or _new_run())


def child_record_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of each child's record; called again with ``out``, only later deliveries are added."""
    s, history = _src(spark, folder), child_history.ChildHistory(spark, out or work_dir(spark, "history"))
    history.start(s.balita, s.lokasi)
    history.add(import_deliveries(spark, folder))
    return history.table()


def merge_duplicate_children(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return merge.merge_duplicate_children(s.balita, s.pengukuran, work_dir(spark, "merged"))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return quality.ignored_corrections(s.dataset, s.balita, s.pengukuran)


def serial_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return ingest.serial_keys(s.dataset, s.lokasi)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return constraints.check_constraints(s.dataset, s.lokasi, s.balita, s.pengukuran)


def lost_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return quality.lost_staging_rows(s.dataset, s.lokasi)


def nik_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.nik_conflicts(_src(spark, folder).dataset)


def same_day_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.same_day_readings(_src(spark, folder).dataset)


def distinct_staging(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_staging(_src(spark, folder).dataset)


def label_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_spelling_groups(_src(spark, folder).pengukuran)


def label_score_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_score_disagreement(_src(spark, folder).pengukuran)


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return quality.orphan_readings(s.pengukuran, s.balita)


# -- star schema ----------------------------------------------------------------------------

def _known(s: Sources) -> DataFrame:
    return star.known_readings(cleaning.clean_readings(s.pengukuran), s.balita)


def _published(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write one star table to a fresh warehouse folder and return it as stored."""

    wh = warehouse.Warehouse(spark, work_dir(spark, "warehouse"))
    wh.publish(name, lambda: df, "build")
    return wh.table(name)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "dim_date", star.build_dim_date(cleaning.clean_readings(_src(spark, folder).pengukuran)))


def build_dim_lokasi(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "dim_lokasi", star.build_dim_lokasi(cleaning.clean_locations(_src(spark, folder).lokasi)))


def build_dim_pengukuran(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaning.clean_readings(_src(spark, folder).pengukuran)
    return _published(spark, "dim_pengukuran", star.build_dim_pengukuran(clean))


def build_dim_status(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "dim_status", star.build_dim_status(_known(_src(spark, folder))))


def build_dim_balita(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse.Warehouse(spark, work_dir(spark, "warehouse"))
    wh.publish_children(cleaning.clean_children(_src(spark, folder).balita, flag_imputed=True), "build")
    return wh.table("dim_balita")


def build_fact_gizi(spark: SparkSession, folder: str) -> DataFrame:
    known = _known(_src(spark, folder))
    return _published(spark, "fact_gizi", star.build_fact_gizi(known, star.build_dim_status(known)))


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    clean_r = cleaning.clean_readings(s.pengukuran)
    known = star.known_readings(clean_r, s.balita)
    dim_status = star.build_dim_status(known)
    return star.star_view(
        star.build_fact_gizi(known, dim_status), star.build_dim_date(clean_r),
        star.build_dim_balita(cleaning.clean_children(s.balita)),
        star.build_dim_lokasi(cleaning.clean_locations(s.lokasi)),
        star.build_dim_pengukuran(clean_r), dim_status)


def fact_positional_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.fact_positional_keys(s)


# -- sources, sinks and pipelines -----------------------------------------------------------

def snapshot_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    s = _src(spark, folder)
    return csv_io.replace_exports(spark, {"lokasi": s.lokasi, "pengukuran": s.pengukuran, "balita": s.balita},
                                  out or work_dir(spark, "snapshots"))


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    out = work_dir(spark, "snapshots")
    csv_io.snapshot_tables(spark, {"pengukuran": s.pengukuran}, out)
    return csv_io.read_csv(spark, f"{out}/pengukuran.csv", PENGUKURAN)


def warehouse_load(spark: SparkSession, folder: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    root = out or work_dir(spark, "warehouse")
    csv_io.replace_exports(spark, {"clean_balita": cleaning.clean_children(_src(spark, folder).balita)}, f"{root}/exports")
    path = f"{csv_io.latest_exports(spark, f'{root}/exports')}/clean_balita.csv"
    return warehouse.load_csv_table(spark, path, f"{root}/tables/balita", BALITA, run_id or _new_run())


def report_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    trend = reports.monthly_trend(facts_from_sources(_src(spark, folder)))
    return warehouse.export_report(spark, trend, out or work_dir(spark, "reports"), "monthly_trend")


def refresh_warehouse(spark: SparkSession, folder: str, out: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    return warehouse.refresh_warehouse(spark, _src(spark, folder), out or work_dir(spark, "warehouse"),
                                       run_id or _new_run())


def load_and_report(spark: SparkSession, folder: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    out, run_id = (out or work_dir(spark, "load-and-report")).rstrip("/"), run_id or _new_run()
    store, root = _store(spark, folder, f"{out}/store"), f"{out}/warehouse"
    normalise.normalise_batch(store, store.base.dataset, run_id)
    warehouse.refresh_warehouse(spark, store.sources(), root, run_id)
    return warehouse.monthly_trend_from(warehouse.Warehouse(spark, root))


def incremental_star_refresh(spark: SparkSession, folder: str, out: str | None = None,
                             run_id: str | None = None) -> DataFrame:
    out = (out or work_dir(spark, "star")).rstrip("/")
    store = _store(spark, folder, f"{out}/store")
    return warehouse.load_and_refresh(spark, store, store.base.dataset, f"{out}/warehouse", run_id or _new_run())


# -- analyses -------------------------------------------------------------------------------

def weight_change_between_readings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weight_change_between_readings(facts_from_sources(_src(spark, folder)))


def child_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.child_latest_status(facts_from_sources(_src(spark, folder)))


def persistent_stunting_children(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.persistent_stunting_children(facts_from_sources(_src(spark, folder)))


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_coverage(facts_from_sources(_src(spark, folder), places=True))


def stunting_by_sex_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stunting_by_sex_month(facts_from_sources(_src(spark, folder), sex=True))


def yearly_prevalence_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yearly_prevalence_change(facts_from_sources(_src(spark, folder)))


def prevalence_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.prevalence_by_district(facts_from_sources(_src(spark, folder), places=True))


def prevalence_by_health_post(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.prevalence_by_health_post(facts_from_sources(_src(spark, folder), places=True))


def village_monthly_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.village_monthly_prevalence(facts_from_sources(_src(spark, folder), places=True))


def village_kpi_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.village_kpi_all_periods(facts_from_sources(_src(spark, folder), places=True))


def approx_children_by_village(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_children_by_village(facts_from_sources(_src(spark, folder), places=True))


def approx_zscore_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_zscore_quantiles(facts_from_sources(_src(spark, folder)))


def approx_birth_medians(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_birth_medians(_src(spark, folder).balita)


def stunting_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stunting_rate_forecast(facts_from_sources(_src(spark, folder)))


def child_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.child_identity_clusters(_src(spark, folder).balita)


def age_band_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.age_band_prevalence(facts_from_sources(_src(spark, folder)))


def stunting_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stunting_transitions(facts_from_sources(_src(spark, folder)))


def health_post_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.health_post_reporting_gaps(facts_from_sources(_src(spark, folder), places=True))


def implausible_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.implausible_zscores(facts_from_sources(_src(spark, folder), places=True))


def skdn_by_village_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return analytics.skdn_by_village_month(facts_from_sources(s, places=True), s.balita,
                                           cleaning.clean_locations(s.lokasi))


def time_to_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.time_to_recovery(facts_from_sources(_src(spark, folder)))


def smoothed_village_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.smoothed_village_rates(facts_from_sources(_src(spark, folder), places=True))


def dashboard_period_bundle(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return bundle.dashboard_period_bundle(facts_from_sources(s, places=True, sex=True), s.batas_desa)


def boundary_scan(spark: SparkSession, folder: str) -> DataFrame:
    return boundaries.boundary_scan(_src(spark, folder).batas_desa)


def neighbouring_villages(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of villages whose areas touch or overlap."""
    found = adjacency.neighbouring_areas(_src(spark, folder).batas_desa, "gid_4", "geometry")
    return found.select(F.col("area_a").alias("gid_a"), F.col("area_b").alias("gid_b"))


def boundary_match_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return boundaries.boundary_match_report(cleaning.clean_locations(s.lokasi), s.batas_desa)


# -- streams --------------------------------------------------------------------------------

def _staging_stream(spark: SparkSession, folder: str):
    # a glob finds the table whether it is one file or a folder of part files
    return streams.staging_stream(spark, f"{folder}/{{dataset}}.parquet")


def stream_staging_to_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    s = _src(spark, folder)
    root = out or work_dir(spark, "stream-readings")
    pairs = streams.stored_reading_pairs(s.balita, s.pengukuran)
    q = streams.stream_staging_to_readings(_staging_stream(spark, folder), pairs, f"{root}/sink",
                                           f"{root}/checkpoint")
    q.awaitTermination()
    return streams.read_readings_sink(spark, f"{root}/sink")


def stream_monthly_rates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    root = out or work_dir(spark, "stream-rates")
    q = streams.stream_monthly_rates(_staging_stream(spark, folder), f"{root}/rates", f"{root}/checkpoint")
    q.awaitTermination()
    return streams.read_monthly_rates(spark, f"{root}/rates")


def stream_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    root = out or work_dir(spark, "stream-quarantine")
    q = streams.stream_quarantine(_staging_stream(spark, folder), f"{root}/valid", f"{root}/quarantine",
                             f"{root}/checkpoint")
    q.awaitTermination()
    return streams.quarantine_summary(spark, f"{root}/valid", f"{root}/quarantine")


def classify_bands(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.classify_bands(_src(spark, folder).pengukuran)


def backfill_labels(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.backfill_labels(_src(spark, folder).pengukuran)


def case_count(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.case_counts(_src(spark, folder).pengukuran)
