"""Data-quality views of staging batches and cleaned readings.

Group counts over tuples with NULLs equal are done in two aggregation levels
(distinct tuples per key first, then per key), so a hot key is combined map-side
instead of gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import classify
from ..schemas import CHILD_COLS, LABEL_COLS, PLACE_COLS, READING_COLS
from .cleaning import clean_readings
from .ingest import new_place_tuples

CHILD_VERSION = [c for c in CHILD_COLS if c != "nik"]
READING_VERSION = [c for c in READING_COLS if c != "tanggal_pengukuran"]

# Older spellings of a class mapped to the band label they mean, per index.
EQUIVALENT_LABELS = {
    "bb_u": {"Sangat Kurang": "Berat Badan Sangat Kurang", "Kurang": "Berat Badan Kurang",
             "Normal": "Berat Badan Normal"},
    "tb_u": {},
    "bb_tb": {"Risiko Gizi Lebih": "Berisiko Gizi Lebih"},
}


def _versions(df: DataFrame, keys: list[str], version_cols: list[str], count_name: str) -> DataFrame:
    per_version = df.groupBy(*keys, *version_cols).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_version.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name), F.sum("_rows").cast("long").alias("n_rows"))
            .where(F.col(count_name) >= 2))


def nik_conflicts(staging: DataFrame) -> DataFrame:
    """Identity numbers with more than one version of the child's attributes."""
    return _versions(staging, ["nik"], CHILD_VERSION, "n_versions")


def same_day_readings(staging: DataFrame) -> DataFrame:
    """Child-days with more than one different reading (NaN equal to NaN)."""
    dated = staging.where(F.col("tanggal_pengukuran").isNotNull())
    return _versions(dated, ["nik", "tanggal_pengukuran"], READING_VERSION, "n_readings").select(
        "nik", "tanggal_pengukuran", "n_readings", "n_rows")


def distinct_staging(staging: DataFrame) -> DataFrame:
    """Exact repeated staging rows removed (NULLs equal, NaN equal to NaN)."""
    return staging.distinct()


def lost_staging_rows(staging: DataFrame, places: DataFrame) -> DataFrame:
    """Staging rows whose child can never be loaded: no location equal on all six place columns.

    Locations are the stored ones plus those the location step would add.
    """
    added = new_place_tuples(staging, places)
    all_places = places.select(*PLACE_COLS).unionByName(added)
    lost = staging.join(all_places, [staging[c] == all_places[c] for c in PLACE_COLS], "left_anti")
    any_null = F.lit(False)
    for c in PLACE_COLS:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(any_null, F.lit("null_place")).otherwise(F.lit("unmatched_post"))
    return (lost.groupBy("desa_kel", "posyandu", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("nik").alias("n_nik")))


def _label_rows(clean: DataFrame) -> DataFrame:
    structs = [F.struct(F.lit(lab).alias("indicator"), F.col(lab).alias("label"),
                        F.col(f"given_{lab}").alias("given"), F.col(f"zs_{lab}").alias("score"))
               for lab in LABEL_COLS]
    return clean.select("pengukuran_id", F.inline(F.array(*structs)))


def label_spelling_groups(readings: DataFrame) -> DataFrame:
    """Cleaned readings per label spelling; given and filled spellings stay separate groups."""
    rows = _label_rows(clean_readings(readings, given_flags=True))
    return rows.groupBy("indicator", "label").agg(F.count(F.lit(1)).alias("n_rows"),
                                                  F.count_if("given").alias("n_given"))


def label_score_disagreement(readings: DataFrame) -> DataFrame:
    """Given labels that name a different band than their own z-score."""
    clean = clean_readings(readings, given_flags=True)
    parts = []
    for lab in LABEL_COLS:
        band = classify(f"zs_{lab}", lab)
        mapped = F.col(lab)
        for old, new in EQUIVALENT_LABELS[lab].items():
            mapped = F.when(F.col(lab) == old, F.lit(new)).otherwise(mapped)
        parts.append(F.struct(F.lit(lab).alias("indicator"), F.col(lab).alias("given_label"),
                              band.alias("band_label"), F.col(f"zs_{lab}").alias("score"),
                              (F.col(f"given_{lab}") & F.col(f"zs_{lab}").isNotNull() & band.isNotNull()
                               & (mapped != band)).alias("_differs")))
    rows = clean.select("pengukuran_id", F.inline(F.array(*parts)))
    return rows.where("_differs").drop("_differs")


def orphan_readings(readings: DataFrame, children: DataFrame) -> DataFrame:
    """Cleaned readings the fact drops: NULL child, or a child id with no child row."""
    clean = clean_readings(readings).select("balita_id")
    null_child = clean.where(F.col("balita_id").isNull()).agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(0).cast("long").alias("n_children")
    ).select(F.lit("null_child").alias("reason"), "n_rows", "n_children")
    known = children.select("balita_id").where(F.col("balita_id").isNotNull())
    unknown = clean.where(F.col("balita_id").isNotNull()).join(known, "balita_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("balita_id").alias("n_children")
    ).select(F.lit("unknown_child").alias("reason"), "n_rows", "n_children")
    return null_child.unionByName(unknown)


def ignored_corrections(staging: DataFrame, children: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of a batch whose child and day are stored with another weight or height.

    A load leaves such days as they are, so these corrections would go unnoticed. One row per
    distinct child, day, weight and height of the batch, beside the number of stored readings
    of that day and the weight and height of the latest one.
    """
    day, sizes = ["balita_id", "tanggal_pengukuran"], ["berat", "tinggi"]
    given = (staging.select("nik", "tanggal_pengukuran", *sizes).distinct()
             .join(children.select("nik", "balita_id"), "nik").select(*day, *sizes).distinct())
    latest = F.max(F.struct("pengukuran_id", *sizes))
    stored = readings.groupBy(*day).agg(F.count(F.lit(1)).alias("n_stored"), latest.alias("latest"))
    same = readings.select(*[F.col(c).alias(f"_{c}") for c in day + sizes])
    agrees = [F.col(c) == F.col(f"_{c}") for c in day] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in sizes]
    return (given.join(same, agrees, "left_anti").join(stored, day)
            .select(*day, *sizes, "n_stored", F.col("latest.berat").alias("stored_berat"),
                    F.col("latest.tinggi").alias("stored_tinggi")))
