"""The dataset manifest against a plain tree built in memory, over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from growthwatch.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, digest string, `row` int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes, fanout):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + fanout])) for i in range(0, len(found[-1]), fanout)])
    return found


def way_up(tree, place, fanout):
    steps = []
    for nodes in tree[:-1]:
        run, at = nodes[place - place % fanout:place - place % fanout + fanout], place % fanout
        steps.append(("".join(run[:at]), "".join(run[at + 1:])))
        place //= fanout
    return steps


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, scratch, fanout):
    # one group spans several pages; others hold one row, repeated rows, NULLs and an empty name
    rows = [(i, "en", f"té {i}", "x", None, 1) for i in range(2500)]
    rows += [(5, None, None, "", "", 2), (None, None, "a", None, None, 3), (8, "", "", None, "d", 4), (9, "é", "z" * 10_000, None, None, 5)]
    rows += [(7, "zz", "again", None, None, 6)] * 5
    leaf = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf sum", leaf).repartition(5)
    manifest.write_manifest(df, f"{scratch}/m", leaf="leaf sum", group="lang", key="doc_id", fanout=fanout)
    got = manifest.proofs(spark, f"{scratch}/m").withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is None, r[0], sha("".join(map(told, r[:3])))))
    names = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(groups[k])], fanout) for k in names]
    top = levels([t[-1][0] for t in trees], fanout)
    want = sorted((leaf, t[-1][0], top[-1][0], way_up(t, i, fanout) + way_up(top, g, fanout))
                  for g, t in enumerate(trees) for i, leaf in enumerate(t[0]))
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got) == want
    assert all(r["folded"] == r["root"] for r in got)
    assert {r["row"]["digest"] for r in got} == {None, "", "d"}

    some = spark.read.parquet(f"{scratch}/m/leaves").where("row.doc_id in (3, 2048, 9)")
    assert {r["row"]["doc_id"] for r in manifest.proofs(spark, f"{scratch}/m", some).collect()} == {3, 2048, 9}


def test_altered_rows_do_not_reach_the_root_and_empty_tables_have_none(spark, scratch):
    df = spark.range(20).select(F.col("id").alias("k"), F.lit(None).cast("string").alias("g"), manifest.row_digest(F.col("id")).alias("leaf"))
    manifest.write_manifest(df, f"{scratch}/m", "leaf", "g", "k")
    bad = manifest.row_digest(F.col("row.k") + 1)
    got = manifest.proofs(spark, f"{scratch}/m").withColumn("reached", manifest.fold(bad, F.col("proof")))
    assert got.where("reached = root").count() == 0 and got.count() == 20
    manifest.write_manifest(df.limit(0), f"{scratch}/none", "leaf", "g", "k")
    assert manifest.proofs(spark, f"{scratch}/none").count() == 0
