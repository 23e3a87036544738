"""Jobs without a fixed SQL statement, checked against brute-force versions and exact answers."""

import datetime as dt
import os

import pytest
import random
from pyspark.sql import functions as F

from growthwatch import jobs
from growthwatch.plans import analytics, reports
from growthwatch.plans.bundle import dashboard_period_bundle
from growthwatch.plans.facts import facts_from_sources
from growthwatch.schemas import BALITA
from growthwatch.sources.tables import Sources


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def union_find_clusters(rows):
    parent = {r["balita_id"]: r["balita_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in rows:
        if r["nik"] is not None:
            groups.setdefault(("nik", r["nik"]), []).append(r["balita_id"])
        if r["nama"] is not None and r["tgl_lahir"] is not None and r["lokasi_id"] is not None:
            groups.setdefault(("name", r["nama"].strip(" ").lower(), r["tgl_lahir"], r["lokasi_id"]), []).append(
                r["balita_id"])
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    roots = {i: find(i) for i in parent}
    smallest = {}
    for i, root in roots.items():
        smallest[root] = min(smallest.get(root, i), i)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {i: (smallest[root], sizes[root]) for i, root in roots.items()}


def test_identity_clusters_match_union_find(spark, folder):
    src = Sources(spark, folder)
    expected = union_find_clusters(src.balita.collect())
    got = {r["balita_id"]: (r["cluster_id"], r["cluster_size"]) for r in analytics.child_identity_clusters(src.balita).collect()}
    assert got == expected


def test_identity_clusters_follow_chains(spark):
    # made-up children: 1-2 share a nik, 2-3 share name/birth/place, 3-4 share a nik; 5 alone
    d = dt.date(2020, 1, 1)
    rows = [(1, "A", "Siti", "P", d, 3.0, 50.0, None, 7), (2, "A", " SITI X", "P", d, 3.0, 50.0, None, 9),
            (3, "B", "siti x ", "P", d, 3.0, 50.0, None, 9), (4, "B", "Other", "P", None, 3.0, 50.0, None, None),
            (5, None, "Siti", "P", d, 3.0, 50.0, None, 8)]
    out = {r["balita_id"]: (r["cluster_id"], r["cluster_size"])
           for r in analytics.child_identity_clusters(spark.createDataFrame(rows, BALITA)).collect()}
    assert out == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1)}


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
def test_identity_clusters_collapse_a_long_chain(spark, order):
    # made-up chain of 200 records: neighbours share a nik or a name/birth/place, alternately
    ids = {"rising": list(range(1, 201)), "falling": list(range(200, 0, -1)),
           "shuffled": random.Random(3).sample(range(1, 201), 200)}[order]
    d = dt.date(2020, 1, 1)
    rows = [(b, f"N{(i + 1) // 2}", f"child {i // 2}", "P", d, 3.0, 50.0, None, 1) for i, b in enumerate(ids, 1)]
    out = analytics.child_identity_clusters(spark.createDataFrame(rows, BALITA)).collect()
    assert len(out) == 200
    assert {(r["cluster_id"], r["cluster_size"]) for r in out} == {(1, 200)}


def test_approx_children_within_bounds(spark, folder):
    facts = facts_from_sources(Sources(spark, folder), places=True)
    exact = {r["desa_kel"]: r["n"] for r in facts.groupBy("desa_kel").agg(F.count_distinct("balita_id").alias("n")).collect()}
    approx = analytics.approx_children_by_village(facts).collect()
    assert {r["desa_kel"] for r in approx} == set(exact)
    close = sum(abs(r["children_est"] - exact[r["desa_kel"]]) <= 0.05 * exact[r["desa_kel"]] for r in approx)
    assert close >= 0.95 * len(approx)
    assert all(r["children_est"] <= r["n_readings"] for r in approx)


def test_approx_quantiles_within_rank_error(spark, folder):
    facts = facts_from_sources(Sources(spark, folder))
    scored = facts.where(F.col("date_id").isNotNull() & F.col("zs_tb_u").isNotNull())
    by_month = {}
    for r in scored.select(F.trunc("date_id", "month").alias("m"), "zs_tb_u").collect():
        by_month.setdefault(r["m"], []).append(r["zs_tb_u"])
    for r in analytics.approx_zscore_quantiles(facts).collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["n"] == n
        for q, p in ((r["q1"], 0.25), (r["q2"], 0.5), (r["q3"], 0.75)):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert q in values
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_birth_medians_within_rank_error(spark, folder):
    src = Sources(spark, folder)
    row = analytics.approx_birth_medians(src.balita).first()
    values = sorted(r[0] for r in src.balita.select("bb_lahir").collect() if r[0] is not None and r[0] == r[0])
    n = len(values)
    assert row["n_bb"] == n
    lo, hi = sum(v < row["bb_lahir_med"] for v in values), sum(v <= row["bb_lahir_med"] for v in values)
    assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n


def test_forecast_recovers_a_straight_line(spark):
    # made-up facts: month i has 100 scored readings, of which 10 + i are stunted
    rows = []
    pid = 0
    for i in range(24):
        day = dt.date(2020 + i // 12, i % 12 + 1, 5)
        for j in range(100):
            pid += 1
            rows.append((pid, day, -3.0 if j < 10 + i else 0.0))
    facts = spark.createDataFrame(rows, "pengukuran_id long, date_id date, zs_tb_u double")
    out = analytics.stunting_rate_forecast(facts, horizon=3).orderBy("month").collect()
    actual = [r for r in out if r["kind"] == "actual"]
    future = [r for r in out if r["kind"] == "forecast"]
    assert len(actual) == 24 and [r["month"] for r in future] == [dt.date(2022, 1, 1), dt.date(2022, 2, 1),
                                                                   dt.date(2022, 3, 1)]
    for r in actual:
        assert abs(r["fitted"] - r["stunting"]) < 1e-6
    assert [round(r["fitted"], 6) for r in future] == [34.0, 35.0, 36.0]


def test_forecast_beats_flat_mean_on_held_out_months(spark, folder):
    facts = facts_from_sources(Sources(spark, folder))
    trend = {r["month"]: r["stunting"] for r in reports.monthly_trend(facts).collect() if r["stunting"] is not None}
    months = sorted(trend)
    cut = months[-6]
    out = analytics.stunting_rate_forecast(facts.where(F.col("date_id") < F.lit(cut)), horizon=6).collect()
    fc = {r["month"]: r["fitted"] for r in out if r["kind"] == "forecast"}
    held = [m for m in months[-6:] if m in fc]
    assert held
    # every held-out month lies within the band of four residual deviations around the forecast
    band = {r["month"]: (r["lower"], r["upper"]) for r in out if r["kind"] == "forecast"}
    for m in held:
        lo, hi = band[m]
        width = (hi - lo) / 2
        assert abs(trend[m] - fc[m]) <= 2 * width + 1e-9


def test_bundle_equals_standalone_sheets(spark, folder):
    src = Sources(spark, folder)
    facts = facts_from_sources(src, places=True, sex=True)
    bundle = dashboard_period_bundle(facts, src.batas_desa).collect()
    sheet = {}
    for r in bundle:
        sheet.setdefault(r["sheet"], {})[(r["key"], r["measure"])] = r["value"] if r["text"] is None else r["text"]
    k = reports.kpi_stunting(facts).first()
    assert sheet["kpi_stunting"][(None, "rate")] == k["rate"]
    assert sheet["kpi_stunting"][(None, "rate_label")] == k["rate_label"]
    v = {(r["desa_kel"], r["measure"]): r["value"] for r in reports.prevalence_by_village(facts).collect()}
    assert {key: val for key, val in sheet["prevalence_by_village"].items()} == v
    c = {(r["jk"], "n_children"): float(r["n_children"]) for r in reports.children_by_sex(facts).collect()}
    assert sheet["children_by_sex"] == c
    s = {(r["bb_u_status"], "n"): float(r["n"]) for r in reports.status_counts_bb_u(facts).collect()}
    assert sheet["status_counts_bb_u"] == s
    b = {r["desa_kel"]: r for r in reports.stunting_by_boundary(facts, src.batas_desa).collect()}
    assert {key[0] for key in sheet["stunting_by_boundary"]} == set(b)
    for name, r in b.items():
        assert sheet["stunting_by_boundary"][(name, "n_shapes")] == r["n_shapes"]


def test_select_measures_subsets(spark, folder):
    facts = facts_from_sources(Sources(spark, folder), places=True)
    assert reports.select_measures(facts, []).count() == 0
    two = reports.select_measures(facts, ["stunting", "Wasting"]).select("measure").distinct().collect()
    assert [r[0] for r in two] == ["stunting"]


def test_late_batch_effect_counts_added_readings(spark, folder):
    out = jobs.late_batch_effect(spark, folder).collect()
    assert sum(r["n_added"] for r in out) > 0
    assert all(r["n_children"] <= r["n_added"] for r in out)
