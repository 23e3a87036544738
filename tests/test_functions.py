"""Column rules: markers, title case, slashes, bands, case count, labels and messages."""

import math

import pytest
from pyspark.sql import functions as F

from growthwatch.functions import rates as R
from growthwatch.functions.bands import case_count, classify
from growthwatch.functions.text import fill_unknown, normalize_slash, null_if_marker, title_case


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_markers_are_exact(spark):
    vals = ["-", "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", " - ", "N/a", "A-B", None]
    out = one_col(spark, vals, null_if_marker)
    assert out[:12] == [None] * 12
    assert out[12:] == [" - ", "N/a", "A-B", None]


def test_title_case_matches_word_rule(spark):
    vals = ["SITI NUR'AINI", "m.rizki", "abdul-aziz", "AYAH/IBU", " SITI ", "MAWAR 2A", "KAB. RITA", None, "", "ÉCOLE élan"]
    out = one_col(spark, vals, title_case)
    assert out == ["Siti Nur'Aini", "M.Rizki", "Abdul-Aziz", "Ayah/Ibu", " Siti ", "Mawar 2A", "Kab. Rita", None, "",
                   "École Élan"]


def test_title_case_is_idempotent_and_matches_python_on_latin(spark):
    vals = ["o'neil mc-DONALD", "x1y2z", "ANNE-marie d'arc", "a.b.c", "  lead"]
    once = one_col(spark, vals, title_case)
    twice = one_col(spark, once, title_case)
    assert once == twice
    assert once == [v.title() for v in vals]


def test_slash_spacing(spark):
    vals = ["AYAH/IBU", "AYAH /IBU", "AYAH/ IBU", "AYAH / IBU", "A  /B", None]
    assert one_col(spark, vals, normalize_slash) == ["AYAH / IBU"] * 4 + ["A  / B", None]


def test_fill_unknown(spark):
    assert one_col(spark, ["-", None, "", "Ayah"], fill_unknown) == ["Tidak Diketahui"] * 3 + ["Ayah"]


BAND_EDGES = [
    (-3.01, "Berat Badan Sangat Kurang", "Sangat Pendek", "Gizi Buruk", 3),
    (-3.0, "Berat Badan Kurang", "Pendek", "Gizi Kurang", 3),
    (-2.0, "Berat Badan Normal", "Normal", "Gizi Baik", 0),
    (1.0, "Risiko Lebih", "Normal", "Berisiko Gizi Lebih", 0),
    (1.01, "Risiko Lebih", "Normal", "Berisiko Gizi Lebih", 2),
    (2.0, "Risiko Lebih", "Tinggi", "Gizi Lebih", 2),
    (3.0, "Risiko Lebih", "Tinggi", "Obesitas", 2),
    (3.01, "Risiko Lebih", "Tinggi", "Obesitas", 3),
    (9999.0, None, None, None, 3),
    (None, None, None, None, 0),
    (float("nan"), None, None, None, 0),
]


@pytest.mark.parametrize("z,bb_u,tb_u,bb_tb,cases", BAND_EDGES)
def test_band_edges_and_case_count(spark, z, bb_u, tb_u, bb_tb, cases):
    df = spark.createDataFrame([(z, z, z)], "zs_bb_u double, zs_tb_u double, zs_bb_tb double")
    row = df.select(classify("zs_bb_u", "bb_u"), classify("zs_tb_u", "tb_u"), classify("zs_bb_tb", "bb_tb"),
                    case_count()).first()
    assert tuple(row) == (bb_u, tb_u, bb_tb, cases)


def label_row(spark, ind, k, n):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    r = R.rate_from("k", "n")
    lab = R.short_label(R.hundredths("k", "n"))
    return df.select(r.alias("rate"), lab.alias("label"), R.fixed_label(R.hundredths("k", "n")).alias("fixed"),
                     R.met_message(r, lab, ind).alias("met"), R.missed_message(r, lab, ind).alias("missed")).first()


@pytest.mark.parametrize("ind,k,n,label,met,missed", [
    (R.OVERWEIGHT, 6, 1073, "0.56%", True, False),
    (R.STUNTING, 4, 25, "16%", True, True),
    (R.STUNTING, 1, 4, "25%", False, True),
    (R.STUNTING, 1, 32, "3.13%", True, False),
    (R.WASTING, 73, 1000, "7.3%", True, True),
    (R.UNDERWEIGHT, 3, 20, "15%", False, True),
    (R.UNDERWEIGHT.with_target(16), 3, 20, "15%", True, False),
])
def test_rates_labels_and_messages(spark, ind, k, n, label, met, missed):
    row = label_row(spark, ind, k, n)
    assert row["rate"] == (k / n) * 100
    assert row["label"] == label
    assert (row["met"] is not None) == met and (row["missed"] is not None) == missed
    if met:
        assert row["met"] == (f"Target Terpenuhi: Angka {ind.title} {label} di bawah batas aman "
                              f"{R.target_text(ind.target)}%. Lanjutkan upaya baik ini!")


def test_saved_overweight_value_is_reproduced(spark):
    row = label_row(spark, R.OVERWEIGHT, 6, 1073)
    assert math.isclose(row["rate"], 0.55917986952469712, rel_tol=0, abs_tol=0)
    assert row["fixed"] == "0.56%"


def test_empty_rate_gives_nothing(spark):
    row = label_row(spark, R.STUNTING, 0, 0)
    assert tuple(row) == (None, None, None, None, None)


def test_fixed_label_two_decimals(spark):
    assert label_row(spark, R.STUNTING, 73, 1000)["fixed"] == "7.30%"
    assert label_row(spark, R.STUNTING, 4, 25)["fixed"] == "16.00%"


def test_title_case_of_other_scripts_is_stable(spark):
    texts = ["\u00dfa", "\U00010428\U00010429 \U00010428", "m.rizki o'neil", "\ufb01ka", "", None]
    once = spark.createDataFrame([(t,) for t in texts], "t string").select(title_case("t").alias("t"))
    rows = once.select("t", title_case("t").alias("again")).collect()
    assert all(r["t"] == r["again"] for r in rows)
    assert rows[1]["t"] == "\U00010400\U00010429 \U00010400"
    assert [r["t"] for r in rows[2::2]] == ["M.Rizki O'Neil", ""]
