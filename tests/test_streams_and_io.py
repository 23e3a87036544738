"""Streams over staging files arriving in pieces, CSV round trips, and physical-plan checks."""

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from growthwatch.plans import reports
from growthwatch.plans.facts import facts_from_sources
from growthwatch.plans.warehouse import load_csv_table
from growthwatch.schemas import BALITA, PENGUKURAN
from growthwatch.sources.csv import read_csv, read_csv_tolerant, snapshot_tables, write_csv
from growthwatch.sources.tables import Sources
from growthwatch.streaming import staging as st
from growthwatch.streaming.staging_sql import (
    STREAM_MONTHLY_RATES_SQL, STREAM_QUARANTINE_SQL, STREAM_STAGING_TO_READINGS_SQL,
)

from compare import diff, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def land_in_pieces(spark, folder, landing, pieces=4):
    """Write the staging table as several files, a piece at a time, as exports would arrive."""
    staging = Sources(spark, folder).dataset.withColumn("_piece", F.abs(F.hash("nik", "tanggal_pengukuran")) % pieces)
    paths = []
    for i in range(pieces):
        path = f"{landing}/piece={i}"
        staging.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{landing}/tmp{i}")
        paths.append((f"{landing}/tmp{i}", path))
    return paths


def arrive(spark, src, landing_dir, name):
    spark.read.parquet(src).coalesce(1).write.parquet(f"{landing_dir}/{name}")


def stream_run(spark, landing_dir, start):
    q = start(st.staging_stream(spark, landing_dir + "/*", max_files_per_trigger=1))
    q.awaitTermination()


def test_streams_survive_restarts_and_any_batching(spark, folder, scratch):
    pieces = land_in_pieces(spark, folder, f"{scratch}/pieces")
    landing = f"{scratch}/landing"
    src = Sources(spark, folder)
    pairs = st.stored_reading_pairs(src.balita, src.pengukuran)

    def readings(stream):
        return st.stream_staging_to_readings(stream, pairs, f"{scratch}/readings", f"{scratch}/cp-readings")

    def rates(stream):
        return st.stream_monthly_rates(stream, f"{scratch}/rates", f"{scratch}/cp-rates")

    def quarantine(stream):
        return st.stream_quarantine(stream, f"{scratch}/valid", f"{scratch}/bad", f"{scratch}/cp-q")

    # two pieces arrive, the streams run and stop; the rest arrive and the streams restart
    for i, (tmp, _) in enumerate(pieces):
        arrive(spark, tmp, landing, f"part{i}")
        if i in (1, len(pieces) - 1):
            for start in (readings, rates, quarantine):
                stream_run(spark, landing, start)
    con = duck(folder)
    assert diff(rows_of_spark(st.read_readings_sink(spark, f"{scratch}/readings")),
                rows_of_sql(con, STREAM_STAGING_TO_READINGS_SQL)) is None
    assert diff(rows_of_spark(st.read_monthly_rates(spark, f"{scratch}/rates")),
                rows_of_sql(con, STREAM_MONTHLY_RATES_SQL)) is None
    assert diff(rows_of_spark(st.quarantine_summary(spark, f"{scratch}/valid", f"{scratch}/bad")),
                rows_of_sql(con, STREAM_QUARANTINE_SQL)) is None


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up readings whose text holds commas, quotes, line breaks and edge spaces
    rows = [(1, 1, 'a, "b"', dt.date(2022, 1, 2), 1.5, float("nan"), " lead", -0.5, "trail ", 0.0, "x\ny", None),
            (2, None, None, None, None, None, "", None, "-", None, "N/A", 2.0)]
    df = spark.createDataFrame(rows, PENGUKURAN)
    out = snapshot_tables(spark, {"pengukuran": df}, scratch).collect()
    assert [(r["tbl"], r["n_rows"]) for r in out] == [("pengukuran", 2)]
    back = {r["pengukuran_id"]: r for r in read_csv(spark, f"{scratch}/pengukuran.csv", PENGUKURAN).collect()}
    assert back[1]["usia_saat_ukur"] == 'a, "b"' and back[1]["bb_tb"] == "x\ny"
    assert back[1]["bb_u"] == " lead" and back[1]["tb_u"] == "trail "
    assert back[1]["tinggi"] != back[1]["tinggi"]  # NaN survives
    assert back[2]["bb_u"] is None and back[2]["tb_u"] == "-" and back[2]["balita_id"] is None


def test_bad_cells_cost_only_themselves(spark, scratch):
    # made-up readings with an impossible day, a number with a comma and a word for an id
    fields = PENGUKURAN.fieldNames()
    given = [dict.fromkeys(fields, "") | {"pengukuran_id": "1", "tanggal_pengukuran": "2022-02-30", "tinggi": "70.5", "bb_u": " x"},
             dict.fromkeys(fields, "") | {"pengukuran_id": "2", "tanggal_pengukuran": "2022-02-03", "tinggi": "70,5"},
             dict.fromkeys(fields, "") | {"pengukuran_id": "two", "tinggi": "-", "bb_u": "-"}]
    text = spark.createDataFrame([tuple(r[f] for f in fields) for r in given], ", ".join(f"{f} string" for f in fields))
    write_csv(text, f"{scratch}/bad")
    got = {r["pengukuran_id"]: r for r in read_csv_tolerant(spark, f"{scratch}/bad", PENGUKURAN).collect()}
    assert got[1]["tanggal_pengukuran"] is None and got[1]["tinggi"] == 70.5 and got[1]["bb_u"] == " x"
    assert got[2]["tanggal_pengukuran"] == dt.date(2022, 2, 3) and got[2]["tinggi"] is None
    assert [got[k]["unreadable"] for k in (1, 2, None)] == [["tanggal_pengukuran"], ["tinggi"], ["pengukuran_id"]]
    loaded = load_csv_table(spark, f"{scratch}/bad", f"{scratch}/kept", PENGUKURAN, "first", tolerant=True)
    assert loaded.count() == 3 and loaded.columns == fields
    with pytest.raises(Exception):
        load_csv_table(spark, f"{scratch}/bad", f"{scratch}/strict", PENGUKURAN, "first")


def test_load_replaces_the_table(spark, scratch, data_root):
    from growthwatch.operators.cleaning import clean_children

    children = clean_children(Sources(spark, os.path.join(data_root, "sf0.001")).balita)
    export = f"{scratch}/balita.csv"
    assert write_csv(children, export) == children.count()
    t1 = load_csv_table(spark, export, f"{scratch}/table", BALITA, "load1")
    t2 = load_csv_table(spark, export, f"{scratch}/table", BALITA, "load2")
    assert t1.count() == t2.count() == children.count()
    assert t2.exceptAll(children).count() == 0
    assert t2.where(F.col("nik").startswith("0")).count() == children.where(F.col("nik").startswith("0")).count()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_period_filter_reaches_the_scan_and_columns_are_pruned(spark, folder):
    facts = facts_from_sources(Sources(spark, folder))
    plan = formatted_plan(reports.kpi_stunting(facts))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "pengukuran.parquet" in block]
    assert len(scans) == 1
    scan = scans[0]
    assert "GreaterThanOrEqual(tanggal_pengukuran,2022-10-01)" in scan
    assert "LessThan(tanggal_pengukuran,2022-11-01)" in scan
    read_schema = [line for line in scan.split("\n") if line.startswith("ReadSchema")][0]
    assert "usia_saat_ukur" not in read_schema and "zs_bb_u" not in read_schema


def test_no_python_in_any_report_plan(spark, folder):
    src = Sources(spark, folder)
    facts = facts_from_sources(src, places=True, sex=True)
    for df in (reports.monthly_trend(facts), reports.prevalence_by_village(facts),
               reports.stunting_by_boundary(facts, src.batas_desa), reports.kpi_all_periods(facts)):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_stream_treats_nan_and_signed_zero_as_one_value(spark, scratch):
    from growthwatch.schemas import STAGING

    # made-up staging rows: the same reading sent twice, once with -0.0 and a NaN score
    def row(zero, nan):
        return ("3201000000000001", "A", "L", None, None, None, None, "P", "K", "C", "PKM", "D", "X", None,
                "5 Bulan", dt.date(2022, 1, 3), 7.0, 60.0, None, zero, None, nan, None, 1.0)

    landing = f"{scratch}/landing"
    spark.createDataFrame([row(0.0, float("nan"))], STAGING).write.parquet(f"{landing}/a")
    spark.createDataFrame([row(-0.0, float("nan"))], STAGING).write.parquet(f"{landing}/b")
    no_pairs = spark.createDataFrame([], "nik string, tanggal_pengukuran date")
    q = st.stream_staging_to_readings(st.staging_stream(spark, landing + "/*", max_files_per_trigger=1), no_pairs,
                                      f"{scratch}/sink", f"{scratch}/cp")
    q.awaitTermination()
    assert st.read_readings_sink(spark, f"{scratch}/sink").count() == 1


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    from growthwatch.__main__ import job_names, main

    assert "monthly_trend" in job_names() and len(job_names()) >= 80
    main(["kpi_stunting", os.path.join(data_root, "sf0.001")])
    assert "rate_label" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["stream_staging_to_readings", "stream_monthly_rates", "stream_quarantine"])
def test_streams_read_a_table_of_several_part_files(spark, scratch, data_root, job):
    from growthwatch import jobs

    given = os.path.join(data_root, "sf0.001")
    for name in ("balita", "pengukuran", "lokasi"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{given}/dataset.parquet").repartition(3).write.parquet(f"{scratch}/dataset.parquet")
    one, several = (getattr(jobs, job)(spark, folder) for folder in (given, scratch))
    assert one.count() > 0
    assert one.exceptAll(several).count() == several.exceptAll(one).count() == 0
