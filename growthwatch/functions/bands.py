"""Nutrition status bands and the abnormal-index count.

A band is half-open, ``lo <= z < hi``. A score outside every band (NULL, NaN,
below -9999 or from 9999 up) has no label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import MISSING_MARKERS, is_missing, nan_to_null

# Label bands per index: (label, lower bound inclusive, upper bound exclusive).
BANDS = {
    # weight-for-age
    "bb_u": [
        ("Berat Badan Sangat Kurang", -9999, -3),
        ("Berat Badan Kurang", -3, -2),
        ("Berat Badan Normal", -2, 1),
        ("Risiko Lebih", 1, 9999),
    ],
    # height-for-age
    "tb_u": [
        ("Sangat Pendek", -9999, -3),
        ("Pendek", -3, -2),
        ("Normal", -2, 2),
        ("Tinggi", 2, 9999),
    ],
    # weight-for-height
    "bb_tb": [
        ("Gizi Buruk", -9999, -3),
        ("Gizi Kurang", -3, -2),
        ("Gizi Baik", -2, 1),
        ("Berisiko Gizi Lebih", 1, 2),
        ("Gizi Lebih", 2, 3),
        ("Obesitas", 3, 9999),
    ],
}

# Normal range per index for the abnormal-index count; a score outside adds one.
# These limits differ from the bands on purpose (height-for-age allows up to 3).
NORMAL_RANGE = {"zs_bb_u": (-2, 1), "zs_tb_u": (-2, 3), "zs_bb_tb": (-2, 1)}

# The score column behind each label column.
SCORE_OF = {"bb_u": "zs_bb_u", "tb_u": "zs_tb_u", "bb_tb": "zs_bb_tb"}


def classify(score: Column | str, index: str) -> Column:
    """The band label of a z-score for index 'bb_u', 'tb_u' or 'bb_tb'; a single CASE."""
    z = nan_to_null(F.col(score) if isinstance(score, str) else score)
    expr = None
    for label, lo, hi in BANDS[index]:
        cond = (z >= lo) & (z < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def backfill(label: Column | str, score: Column | str, index: str, markers=MISSING_MARKERS) -> Column:
    """Keep a given label exactly as spelled; fill a missing one from the score's band."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(is_missing(lab, markers), classify(score, index)).otherwise(lab)


def outside_normal(score: Column | str, score_col: str) -> Column:
    """1 when the score lies outside its normal range, 0 otherwise (NULL and NaN give 0)."""
    lo, hi = NORMAL_RANGE[score_col]
    z = nan_to_null(F.col(score) if isinstance(score, str) else score)
    return F.coalesce((z < lo) | (z > hi), F.lit(False)).cast("int")


def case_count(bb_u: str = "zs_bb_u", tb_u: str = "zs_tb_u", bb_tb: str = "zs_bb_tb") -> Column:
    """jumlahkasus: how many of the three scores are outside their normal range (0-3)."""
    return (outside_normal(bb_u, "zs_bb_u") + outside_normal(tb_u, "zs_tb_u")
            + outside_normal(bb_tb, "zs_bb_tb")).cast("int")
