"""Constraint report: not-null, length, primary-key and foreign-key violations.

Every check yields one row, even with zero violations. Each table is scanned once
for its not-null and length checks (one aggregate of conditional counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LENGTH_LIMITS

STAGING_LENGTH_COLS = ["nik", "jk", "nama", "nama_ortu", "prov", "kab_kota", "kec", "pukesmas",
                       "desa_kel", "posyandu", "usia_saat_ukur", "bb_u", "tb_u", "bb_tb"]
TABLE_LENGTH_COLS = {
    "lokasi": ["prov", "kab_kota", "kec", "pukesmas", "desa_kel", "posyandu"],
    "balita": ["nik", "nama", "jk", "nama_ortu"],
    "pengukuran": ["usia_saat_ukur", "bb_u", "tb_u", "bb_tb"],
}
REPORT_SCHEMA = "tbl string, col string, rule string, n_rows bigint"


def _row_checks(df: DataFrame, tbl: str, not_null: list[str], lengths: list[str]) -> DataFrame:
    checks = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [(c, "length", F.count_if(F.length(c) > LENGTH_LIMITS[c])) for c in lengths]
    agg = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    structs = [F.struct(F.lit(tbl).alias("tbl"), F.lit(c).alias("col"), F.lit(rule).alias("rule"),
                        F.col(f"c{i}").cast("long").alias("n_rows"))
               for i, (c, rule, _) in enumerate(checks)]
    return agg.select(F.inline(F.array(*structs)))


def primary_key_check(df: DataFrame, tbl: str, key: str) -> DataFrame:
    """Rows whose key is NULL or occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("n_rows")).select(
        F.lit(tbl).alias("tbl"), F.lit(key).alias("col"), F.lit("primary_key").alias("rule"), "n_rows")


def foreign_key_check(child: DataFrame, tbl: str, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL references with no parent row."""
    refs = child.select(key).where(F.col(key).isNotNull())
    parents = parent.select(F.col(parent_key).alias(key))
    orphans = refs.join(parents, key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        F.lit(tbl).alias("tbl"), F.lit(key).alias("col"), F.lit("foreign_key").alias("rule"), "n_rows")


def check_constraints(staging: DataFrame, places: DataFrame, children: DataFrame, readings: DataFrame) -> DataFrame:
    parts = [
        _row_checks(staging, "dataset", ["nik"], STAGING_LENGTH_COLS),
        _row_checks(places, "lokasi", [], TABLE_LENGTH_COLS["lokasi"]),
        _row_checks(children, "balita", [], TABLE_LENGTH_COLS["balita"]),
        _row_checks(readings, "pengukuran", [], TABLE_LENGTH_COLS["pengukuran"]),
        primary_key_check(places, "lokasi", "lokasi_id"),
        primary_key_check(children, "balita", "balita_id"),
        primary_key_check(readings, "pengukuran", "pengukuran_id"),
        foreign_key_check(children, "balita", "lokasi_id", places, "lokasi_id"),
        foreign_key_check(readings, "pengukuran", "balita_id", children, "balita_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
