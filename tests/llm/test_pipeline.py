"""The corpus pipeline on a made-up folder with planted copies, benchmark passages and odd rows."""

import random

import corpus_pipeline

# names that stages might use for themselves are ordinary columns here
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, _bad string, _id long, y string"


def passage(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


def test_stages_drop_copies_and_benchmark_passages_only(spark, scratch):
    item = passage(900, 30)
    texts = [passage(i, 60) for i in range(40)]
    texts += [texts[3], texts[3] + " end", f"{passage(50, 20)} {item} {passage(51, 20)}", None, "", "short"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}", len(t or ""), 7, "b", 9, "z") for i, t in enumerate(texts)]
    rows.append((None, "a text without an id", None, None, None, None, None, None, None))
    for name, table in (("documents", spark.createDataFrame(rows, SCHEMA)),
                        ("labels", spark.createDataFrame([], "doc_id long, quality int, toxic int")),
                        ("benchmark", spark.createDataFrame([("x", item), ("none", None)], "item_id string, text string"))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
    kept = docs.collect()
    assert {r["doc_id"] for r in kept} == {*range(40), 43, 45, None} and len(kept) == 43
    assert {r["_row"] for r in kept} == {7, None} and {r["_bad"] for r in kept} == {"b", None}
    mixed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in kept} and {"shard", "slot"} <= set(mixed.columns)


def test_an_empty_table_stays_empty(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
