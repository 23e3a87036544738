"""All period sheets of the dashboard from one filtered scan.

The eleven sheets group the same month of facts by different keys: nothing, the
village, the sex, and each of the three stored labels. One ``GROUPING SETS``
aggregation computes them together (one scan, one shuffle of partial aggregates),
and the result is laid out in long form: (sheet, key, measure, value, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rates as R
from .reports import DEFAULT_MONTH, DEFAULT_YEAR, _kpi_fields, period, shapes_by_name

STATUS = ["bb_tb", "bb_u", "tb_u"]
KEYS = ["desa_kel", "jk", *[f"{s}_status" for s in STATUS]]


def _row(sheet, key, measure, value=None, text=None):
    return F.struct(F.lit(sheet).alias("sheet"), key.cast("string").alias("key"), F.lit(measure).alias("measure"),
                    (value if value is not None else F.lit(None)).cast("double").alias("value"),
                    (text if text is not None else F.lit(None)).cast("string").alias("text"))


def dashboard_period_bundle(facts: DataFrame, boundaries: DataFrame, year: int = DEFAULT_YEAR,
                            month: int | str = DEFAULT_MONTH) -> DataFrame:
    """Every period sheet for (year, month): KPI cards, village, sex and label sheets, boundary sheet."""
    inds = R.INDICATORS
    aggs = [c for i in inds for c in R.counts(i)]
    aggs += [F.count(F.lit(1)).alias("n_readings"), F.count_distinct("balita_id").alias("n_children")]
    aggs += [F.count(f"zs_{s}").alias(f"n_{s}") for s in STATUS]
    sets = [[], ["desa_kel"], ["jk"], *[[f"{s}_status"] for s in STATUS]]
    agg = period(facts, year, month).groupingSets(sets, *KEYS).agg(*aggs, F.grouping_id(*KEYS).alias("_gid"))
    # one row per village: attach that village's boundary shapes (both sides aggregated first)
    shapes = shapes_by_name(boundaries)
    agg = agg.join(shapes, (agg._gid == 15) & (agg.desa_kel == shapes.name_4), "left")

    all_keys = 31
    gid_of = {k: all_keys ^ (1 << (len(KEYS) - 1 - i)) for i, k in enumerate(KEYS)}
    rows = []
    overall = F.col("_gid") == all_keys
    for i in inds:
        f = _kpi_fields(i)
        sheet = f"kpi_{i.key}"
        for m in ["rate", "below_target", "above_target"]:
            rows.append((overall, _row(sheet, F.lit(None), m, f[m])))
        for m in ["rate_label", "met_message", "missed_message"]:
            rows.append((overall, _row(sheet, F.lit(None), m, text=f[m])))
    village = F.col("_gid") == gid_of["desa_kel"]
    for i in inds:
        rows.append((village, _row("prevalence_by_village", F.col("desa_kel"), i.key, _kpi_fields(i)["rate"])))
    rows.append((village, _row("readings_by_village", F.col("desa_kel"), "n_readings", F.col("n_readings"))))
    named = village & F.col("desa_kel").isNotNull()
    st = _kpi_fields(R.STUNTING)
    rows.append((named, _row("stunting_by_boundary", F.col("desa_kel"), "rate", st["rate"])))
    rows.append((named, _row("stunting_by_boundary", F.col("desa_kel"), "met_message", text=st["met_message"])))
    rows.append((named, _row("stunting_by_boundary", F.col("desa_kel"), "missed_message",
                             text=st["missed_message"])))
    rows.append((named, _row("stunting_by_boundary", F.col("desa_kel"), "n_shapes",
                             F.coalesce(F.size("shapes"), F.lit(0)))))
    rows.append((F.col("_gid") == gid_of["jk"], _row("children_by_sex", F.col("jk"), "n_children",
                                                     F.col("n_children"))))
    for s in STATUS:
        rows.append((F.col("_gid") == gid_of[f"{s}_status"],
                     _row(f"status_counts_{s}", F.col(f"{s}_status"), "n", F.col(f"n_{s}"))))
    picked = [F.when(cond, r) for cond, r in rows]
    return agg.select(F.explode(F.array_compact(F.array(*picked))).alias("r")).select("r.*")
