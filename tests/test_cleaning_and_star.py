"""Cleaning edge cases, dense ids, star keys and the positional-key mismatch."""

import datetime as dt

from pyspark.sql import functions as F

from growthwatch.operators import cleaning, star
from growthwatch.operators.keys import dense_ids
from growthwatch.schemas import BALITA, LOKASI, PENGUKURAN

D = dt.date(2022, 10, 3)


def children(spark, rows):
    return spark.createDataFrame(rows, BALITA)


def reading(pid, bid=1, date=D, berat=10.0, tinggi=80.0, labels=(None, None, None), scores=(0.0, 0.0, 0.0)):
    return (pid, bid, "12 Bulan", date, berat, tinggi, labels[0], scores[0], labels[1], scores[1], labels[2], scores[2])


def test_clean_children_rules(spark):
    # invented children for the test
    rows = [
        (1, "0000000000000012", "SITI NUR'AINI", "l", None, 1.0, None, "AYAH/IBU", None),
        (2, "2", "m.rizki", "P", None, 2.0, None, "ayah /ibu", None),
        (3, "3", "abdul-aziz", "-", None, 3.0, None, "Ayah/ Ibu", None),
        (4, "4", "-", "P", None, 4.0, None, "-", None),
        (5, "5", "x", "P", None, None, None, None, 1),
        (6, "6", "y", "P", None, float("nan"), None, "", 1),
    ]
    out = {r["balita_id"]: r for r in cleaning.clean_children(children(spark, rows)).collect()}
    assert out[1]["nik"] == "0000000000000012"
    assert [out[i]["nama"] for i in (1, 2, 3, 4)] == ["Siti Nur'Aini", "M.Rizki", "Abdul-Aziz", None]
    assert [out[i]["jk"] for i in (1, 3)] == ["L", None]
    assert [out[i]["nama_ortu"] for i in (1, 2, 3)] == ["Ayah / Ibu"] * 3
    assert [out[i]["nama_ortu"] for i in (4, 5, 6)] == ["Tidak Diketahui"] * 3
    assert out[5]["bb_lahir"] == 2.5 and out[6]["bb_lahir"] == 2.5
    assert out[5]["tb_lahir"] is None  # every birth length is missing, so it stays missing


def test_birth_median_is_exact(spark):
    rows = [(i, str(i), "a", "L", None, v, None, None, None) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])]
    m = cleaning.birth_medians(children(spark, rows)).first()
    assert (m["bb_lahir_median"], m["n_bb"], m["tb_lahir_median"], m["n_tb"]) == (2.5, 4, None, 0)


def test_clean_readings_rules(spark):
    rows = [
        reading(1, berat=0.0), reading(2, berat=None), reading(3, berat=-1.0), reading(4, date=None),
        reading(5, tinggi=float("nan")),
        reading(6, labels=("Kurang", "-", None), scores=(0.0, -2.5, float("nan"))),
        reading(7, labels=("-", None, "Risiko Gizi Lebih"), scores=(0.0, 2.5, 1.5)),
    ]
    df = spark.createDataFrame(rows, PENGUKURAN)
    out = {r["pengukuran_id"]: r for r in cleaning.clean_readings(df).collect()}
    assert sorted(out) == [3, 6, 7]
    assert (out[6]["bb_u"], out[6]["tb_u"], out[6]["bb_tb"], out[6]["zs_bb_tb"]) == ("Kurang", "Pendek", None, None)
    assert (out[7]["bb_u"], out[7]["tb_u"], out[7]["bb_tb"]) == ("Berat Badan Normal", "Tinggi", "Risiko Gizi Lebih")


def test_clean_locations_keeps_both_ids(spark):
    rows = [(1, "P", "K", "C", "PKM", "DESA", "MAWAR 2A"), (2, "P", "K", "C", "PKM", "DESA", "MAWAR 2A"),
            (3, "P", "KAB. RITA", "C", "PKM", "desa", "-")]
    out = {r["lokasi_id"]: r for r in cleaning.clean_locations(spark.createDataFrame(rows, LOKASI)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["posyandu"] == "Mawar 2A" and out[3]["posyandu"] == "Tidak Diketahui"
    assert out[3]["kab_kota"] == "Kab. Rita" and out[3]["desa_kel"] == "Desa"


def test_dense_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    seen = []
    for parts in (1, 3, 17):
        df = dense_ids(base.repartition(parts), ["k"], "new_id", start=100, num_partitions=parts + 2)
        rows = sorted((r["k"], r["new_id"]) for r in df.collect())
        ids = sorted(i for _, i in rows)
        assert ids == list(range(101, 5101))
        assert [i for _, i in rows] == ids  # ascending order of k
        seen.append(rows)
    assert seen[0] == seen[1] == seen[2]


def test_key_modes_expose_misaligned_join(spark):
    # readings 1, 2, 3; reading 1 has weight 0 and is dropped
    readings = spark.createDataFrame([
        reading(1, berat=0.0, scores=(0.0, 0.0, 0.0)),
        reading(2, scores=(0.0, -2.5, 0.0)),
        reading(3, scores=(0.0, 0.5, 0.0)),
    ], PENGUKURAN)
    kids = children(spark, [(1, "1", "a", "L", None, 3.0, 50.0, "x", 1)])
    from growthwatch.plans.analytics import fact_positional_keys
    from growthwatch.sources.tables import Sources

    out = {r["pengukuran_id"]: r for r in fact_positional_keys(Sources(spark, None, pengukuran=readings,
                                                                        balita=kids)).collect()}
    assert (out[2]["zs_tb_u_source"], out[2]["zs_tb_u_positional"]) == (-2.5, 0.5)
    assert (out[3]["zs_tb_u_source"], out[3]["zs_tb_u_positional"]) == (0.5, None)


def test_fact_status_ids_match_null_triples(spark):
    readings = spark.createDataFrame([
        reading(5, scores=(9999.0, 9999.0, 9999.0)),
        reading(6, scores=(None, None, None)),
        reading(7, scores=(float("nan"), 0.0, 0.0)),
        reading(8, bid=99),  # unknown child
    ], PENGUKURAN)
    kids = children(spark, [(1, "1", "a", "L", None, 3.0, 50.0, "x", 4)])
    known = star.known_readings(cleaning.clean_readings(readings), kids)
    dim = star.build_dim_status(known)
    fact = {r["pengukuran_id"]: r for r in star.build_fact_gizi(known, dim).collect()}
    assert sorted(fact) == [5, 6, 7]
    assert fact[5]["status_gizi_id"] == fact[6]["status_gizi_id"] == 1
    assert fact[7]["status_gizi_id"] == 2
    assert [fact[i]["fact_id"] for i in (5, 6, 7)] == [1, 2, 3]
    assert [fact[i]["jumlahkasus"] for i in (5, 6, 7)] == [3, 0, 0]
    assert fact[5]["lokasi_id"] == 4


def test_exact_median_matches_python_on_random_columns(spark):
    import random
    import statistics

    from growthwatch.operators.quantiles import exact_median, exact_medians

    rng = random.Random(7)
    for size in (1, 2, 5, 60, 501):
        values = [rng.choice([None, float("nan"), round(rng.uniform(-5, 5), 1), rng.randint(-3, 3)])
                  for _ in range(size)]
        df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "bb_lahir double")
        clean = [float(v) for v in values if v is not None and v == v]
        got, n = exact_median(df.repartition(3), "bb_lahir")
        assert n == len(clean)
        assert got == (statistics.median(clean) if clean else None)
        assert exact_medians(df, ["bb_lahir"]) == {"bb_lahir": (got, n)}
