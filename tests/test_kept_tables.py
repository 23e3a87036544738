"""Jobs called again on the folder that keeps their tables, and reports of the latest month."""

import datetime as dt

import pytest
from growthwatch import jobs
from growthwatch.plans import reports, warehouse
from growthwatch.schemas import PENGUKURAN
from growthwatch.session import writer_lock
from growthwatch.sources import csv


def _half(spark, data_root, scratch) -> str:
    """The smallest tables with half of the stored readings."""
    for name in ("dataset", "lokasi", "balita", "pengukuran"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        (table.where("pengukuran_id % 2 = 0") if name == "pengukuran" else table).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_refresh_replaces_the_warehouse(spark, data_root, scratch):
    out = f"{scratch}/warehouse"
    full = {r["tbl"]: r["n_rows"] for r in jobs.refresh_warehouse(spark, f"{data_root}/sf0.001", out).collect()}
    half = {r["tbl"]: r["n_rows"] for r in jobs.refresh_warehouse(spark, _half(spark, data_root, scratch), out).collect()}
    assert 0 < half["fact_gizi"] < full["fact_gizi"]
    assert half["dim_balita"] == full["dim_balita"]
    with writer_lock(spark, out, "another run"):
        with pytest.raises(RuntimeError, match="another run"):
            jobs.refresh_warehouse(spark, f"{data_root}/sf0.001", out)


def test_a_second_export_replaces_the_first(spark, data_root, scratch):
    given, out = f"{data_root}/sf0.001", f"{scratch}/exports"
    full = {r["tbl"]: r["n_rows"] for r in jobs.snapshot_tables(spark, given, out).collect()}
    half = {r["tbl"]: r["n_rows"] for r in jobs.snapshot_tables(spark, _half(spark, data_root, scratch), out).collect()}
    latest = csv.latest_exports(spark, out)
    assert half["pengukuran"] == csv.read_csv(spark, f"{latest}/pengukuran.csv", PENGUKURAN).count() < full["pengukuran"]
    assert spark.read.text(f"{latest}/lokasi.csv").count() > 0
    reports = [jobs.report_csv_export(spark, folder, f"{scratch}/reports").collect() for folder in (given, scratch, given)]
    assert reports[0] == reports[2] != reports[1]


def test_a_stopped_refresh_goes_on_with_its_run(spark, data_root, scratch, monkeypatch):
    given = f"{data_root}/sf0.001"
    whole = jobs.incremental_star_refresh(spark, given).collect()
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_refresh_facts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.incremental_star_refresh(spark, given, f"{scratch}/star", "r")
    assert jobs.incremental_star_refresh(spark, given, f"{scratch}/star", "r").collect() == whole
    tables = [jobs.warehouse_load(spark, given, f"{scratch}/loaded").count() for _ in range(2)]
    assert tables[0] == tables[1] > 0


def test_batch_loaded_twice_adds_no_readings_of_known_days(spark, data_root, scratch):
    first, again = ({r["tbl"]: r for r in jobs.normalise_batch(spark, f"{data_root}/sf0.001", f"{scratch}/store").collect()}
                    for _ in range(2))
    for name, row in again.items():
        assert row["rows_before"] == first[name]["rows_before"] + first[name]["rows_added"]
    assert again["balita"]["rows_added"] == 0


def test_stream_resumes_where_it_stopped(spark, data_root, scratch):
    first, again = (sorted(jobs.stream_monthly_rates(spark, f"{data_root}/sf0.001", f"{scratch}/rates").collect(), key=str)
                    for _ in range(2))
    assert first and first == again


def test_latest_month_is_the_last_with_data(spark):
    rows = [(dt.date(2022, 3, 1), "A"), (dt.date(2022, 7, 9), "B"), (dt.date(2023, 1, 1), "C"), (None, "D")]
    facts = spark.createDataFrame(rows, "date_id date, desa_kel string")
    assert [r["desa_kel"] for r in reports.readings_by_village(facts, 2022, "latest").collect()] == ["B"]
    assert reports.readings_by_village(facts, 2021, "latest").collect() == []
