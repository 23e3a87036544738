"""Corpus operators on small made-up tables with odd rows, against brute force or exact round trips."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from growthwatch.llm import (attention_lm, decontaminate, line_dedup, mixing, neighbours, quality, sharding, simhash,
                             token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, shard string, `key` string"


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


# Made-up texts: copies, a passage on lines of its own, blank, missing and very long texts.
TEXTS = ([passage(1, 60), passage(1, 60), passage(1, 60) + " end", None, "", " \t\n", "one", "Two words",
          passage(2, 20) + "\n" + passage(3, 55) + "\n\n" + passage(4, 9), passage(5, 8) + "\n" + passage(3, 55),
          "same line here\n" * 40, passage(6, 30_000)] + [passage(s, 40) for s in range(10, 40)])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 4}", None, 7, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1], (None, "an idless text", None, None, 3, 1, "", "")], SCHEMA)


def test_near_duplicates_match_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    assert len(got) == docs.count() and prints[3] == prints[4] == prints[5] == 0
    ids = [i for i in prints if i is not None]
    group = {i: i for i in ids}
    for _ in ids:
        group = {i: min(group[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= 4) for i in ids}
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, passage(60, 50)), (None, passage(61, 50)), (None, passage(61, 50)), (7, passage(62, 50)),
            (7, passage(63, 50)), (7, passage(63, 50)), (None, passage(62, 50)), (9, passage(62, 50)), (8, None)]
    got = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([rows[0], rows[1], rows[3], rows[4], rows[8]])


def test_dense_fingerprints_stay_connected():
    near = np.array([5 ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)] + [0x7FF << 40], np.uint64)
    found = [simhash.links_in_bucket(near, b, 2, 6) for b in range(64)]
    group = {int(x): int(x) for x in near}
    for _ in near:
        for a, b in ((int(x), int(y)) for f in found for x, y in zip(*f)):
            group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) == 2


def test_shards_are_even_and_slots_have_no_gaps(docs):
    got = sharding.shard_assignments(docs, 7).collect()
    counts = Counter(r["shard"] for r in got)
    assert len(got) == docs.count() and set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}
    assert all(r["text_crc32"] == zlib.crc32((TEXTS[r["doc_id"]] or "").encode()) for r in got if r["doc_id"] is not None)
    one_id = docs.withColumn("doc_id", F.lit(1))
    assert {r["count"] for r in sharding.shard_assignments(one_id, 4).groupBy("shard").count().collect()} == {11}
    assert sharding.sharded_documents(docs.limit(0), 3).count() == 0


def test_thousands_of_shards_fill_evenly(spark):
    ids = spark.range(7000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    got = sharding.shard_assignments(ids, 3000).groupBy("shard").agg(F.count("slot").alias("n"), F.max("slot").alias("last"))
    assert Counter((r["n"], r["last"]) for r in got.collect()) == {(2, 1): 2000, (3, 2): 1000}


def test_contamination_matches_word_by_word_search(spark, docs):
    items = [("a", passage(1, 60)[15:200]), ("b", "one"), ("c", None), ("d", "..."), ("a2", passage(1, 60)[15:200])]
    got = {r["doc_id"]: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, found = (text or "").lower().split(), set(), set()
        for name, item in items:
            given = (item or "").replace(".", " ").split()
            size = min(10, len(given))
            for k in range(len(given) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == given[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(name)
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"])) == (len(words), len(hit), found)


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, f"{scratch}/tokens", path, end_id=2, block_tokens=500)
    tokenizer, at = Tokenizer.from_file(path), 0
    for r in token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect():
        text = "an idless text" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    for width in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(width).integers(0, 1 << width, 101, dtype=np.uint64).astype(np.uint32)
        assert (token_files.unpack(token_files.pack(ids, width), width, 20, 33) == ids[33:53]).all()


def test_base_scores_are_exact_and_scores_are_finite(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = attention_lm.score_texts(docs, path, head_words=50, steps=3).where("doc_id is not null").collect()
    counts = Counter()
    for i, text in [*enumerate(TEXTS), (1, TEXTS[1]), (None, "an idless text")]:
        if i is None or zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update([*(text or "").lower().split(), ""])
    norm = sum(counts.values()) + len(counts) + 1
    for r in got:
        words = [*(TEXTS[r["doc_id"]] or "").lower().split(), ""]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / norm) for w in words), rel_tol=1e-9)
        assert r["score"] < 0


def test_subwords_of_all_words_are_counted(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = attention_lm.subword_counts(attention_lm.subword_pairs(attention_lm.word_counts(docs), path)).collect()
    subwords, want = attention_lm.Subwords(path), Counter()
    for text in [*TEXTS, TEXTS[1], "an idless text"]:
        want.update(subwords.stream(subwords.numbers([*(text or "").lower().encode().split(), b""])).tolist())
    assert {r["id"]: r["n"] for r in got} == want


def test_attention_learns_from_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    subwords = attention_lm.Subwords(path)
    texts = [f"{' '.join([a + ' two three ' + b] * 8)} {i}" for i in range(1250) for a, b in (("one", "four"), ("uno", "cuatro"))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    given = [t.encode().split() + [b""] for t in texts]
    model = attention_lm.untrained(attention_lm.word_counts(docs), path)
    numbers, text = subwords.numbers(sum(given[:50], [])), np.repeat(np.arange(50), [len(g) for g in given[:50]])
    distinct, words = np.unique(numbers, return_inverse=True)
    known = model.describe(subwords, distinct)
    before = model.log_shifts(known, words, text).mean()
    total = sum(map(len, given))
    windows = attention_lm.train(model, docs, path, "<|endoftext|>", total, steps=100)
    assert total <= windows * attention_lm.WINDOW < total + 12 * attention_lm.WINDOW
    assert model.log_shifts(known, words, text).mean() > before + 0.5


def test_empty_tables_and_odd_texts_are_scored(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, text string, row int, word string"
    assert attention_lm.score_texts(spark.createDataFrame([], schema), path, steps=3).count() == 0
    rows = [(5, None, 1, "a"), (5, "", 1, "a"), (None, "a b", 2, None), (7, "x" * 300_000 + " y", 3, "")]
    got = attention_lm.score_texts(spark.createDataFrame(rows, schema), path, steps=3).collect()
    assert sorted(r["n_tokens"] for r in got) == [1, 1, 3, 3]
    assert all(r["train_tokens"] == 8 and math.isfinite(r["score"]) and r["score"] < 0 for r in got)


def test_windows_score_each_word_once_and_texts_apart(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    subwords, rng = attention_lm.Subwords(path), np.random.default_rng(3)
    model = attention_lm.untrained(attention_lm.word_counts(docs), path)
    model.weights["out"] = rng.normal(0, 1, model.weights["out"].shape).astype(np.float32)
    names = [b"", b"one", b"caf\xc3\xa9", b"don't", b"\xc2\xa0", b"x\xe3\x80\x80y", b"<|endoftext|>", b"unheard-of"]
    alone = [subwords.tokenizer.encode(" " + w.decode(), add_special_tokens=False).ids for w in names[1:]]
    numbers = subwords.numbers(names)
    assert subwords.stream(numbers[1:]).tolist() == sum(alone, [])
    known = model.describe(subwords, numbers)
    texts = [np.append(rng.integers(1, len(names), n), 0) for n in (0, 5, 70, 1, 33)]
    both = model.log_shifts(known, np.concatenate(texts), np.repeat(np.arange(5), [len(t) for t in texts]))
    apart = [model.log_shifts(known, t, np.zeros(len(t), int)) for t in texts]
    assert np.allclose(both[:7], np.concatenate(apart[:2]), atol=1e-3)
    assert len(both) == sum(map(len, texts)) and np.isfinite(both).all()


def test_lexicon_sees_through_disguise():
    # made-up insults "grobnik" and "vlutter" among neutral words; the last texts hide them
    clean = [passage(s, 30) for s in range(200)]
    toxic = [f"{passage(s, 15)} {('grobnik', 'vlutter')[s % 2]} {passage(s + 1, 15)}" for s in range(200, 300)]
    lexicon = toxicity.learn(toxic, clean)
    found = lexicon.automaton()
    for text, bad in (("a Grobnik!", True), ("gr0bn1k", True), ("grоbnik", True), ("vlütter", True),
                      ("hello there", False), (None, False), ("", False)):
        assert (lexicon.score(lexicon.rate(found, text)) >= 0.7) == bad


def test_neighbours_of_odd_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 100 = 0"), k=5, block_rows=64).collect()
    x, hits = np.array([r[1] for r in rows[:300]] + [rows[0][1]]), 0
    for q in (0, 100, 200):
        apart = np.sqrt(((x - x[q]) ** 2).sum(1))
        apart[q] = np.inf
        best = {304 if i == 300 else int(i) for i in np.argsort(apart)[:5]}
        hits += len(best & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits >= 14 and {r["query_id"] for r in got} == {0, 100, 200}
    assert next(r["vec_id"] for r in got if (r["query_id"], r["rank"]) == (0, 1)) == 304


@pytest.mark.parametrize("n, copies", [(1, 0), (2, 0), (5, 3), (20, 0), (30, 3), (30, 15)])
def test_small_tables_give_all_neighbours_up_to_k(spark, n, copies):
    draw = np.random.default_rng(n)
    x = draw.normal(size=(n, 6))
    x[n - copies:] = x[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = [(r["rank"], r["vec_id"]) for r in neighbours.nearest(df, df.where("vec_id = 0"), k=10).orderBy("rank").collect()]
    apart = np.sqrt(((x - x[0]) ** 2).sum(1))
    best = [int(i) for i in np.lexsort((np.arange(n), apart)) if i][:10]
    assert got == [(i + 1, v) for i, v in enumerate(best)]


def test_accents_made_by_the_tokenizer_stay_with_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = token_files.WordEncoder(path)
    for word in ["TARİHİ!", "BELEDİYESİ,", *(f"क{chr(c)}।!" for c in range(0x958, 0x960)), *(f"{chr(c)}..." for c in range(0x958, 0x960)),
                 "naïve!", "Ελλάδα;", "한국어.", "ﬁn!", "Å,"]:
        size, ids = known.encode(pa.array([word]))
        assert ids.tolist() == known.tokenizer.encode(word, add_special_tokens=False).ids, word


def test_later_passages_go_and_short_repeats_stay(docs):
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_passages(docs).where("doc_id != 1").collect()}
    assert got[0]["text"] == TEXTS[0] and got[8]["text"] == TEXTS[8] and got[3]["text"] is None
    assert got[9]["text"] == passage(5, 8) and got[9]["n_removed"] == 1
    assert got[10]["text"].count("same line here") < 40 and got[11]["n_removed"] == 0


def test_repeats_inside_lines_go_to_the_word(spark):
    shared, other = passage(50, 70).split(), passage(51, 400).split()
    texts = [" ".join(other[:9] + shared + other[9:20]), " ".join(other[30:41] + shared[5:60]) + "\n" + "tail  of it",
             "x " + " ".join(shared[:49]) + " y", "\t" + "\n".join(shared[10:65]) + " z", "spam " * 300,
             " ".join(other[100:300] + other[120:190] + ["q"] + other[290:300]), " ".join(shared[20:] + other[9:20]),
             " ".join(other[110:180] + other[2:6] + shared[:52])]
    seen, want = set(), []
    for text in texts:
        words = text.split()
        runs, gone = [tuple(words[i:i + 50]) for i in range(len(words) - 49)], set()
        for i, run in enumerate(runs):
            if run in seen or run in runs[:max(0, i - 49)]:
                gone.update(range(i, i + 50))
        seen.update(runs)
        want.append([w for i, w in enumerate(words) if i not in gone])
    got = line_dedup.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = [r["text"] for r in got.orderBy("doc_id").collect()]
    assert [t.split() for t in got] == want and [len(w) for w in want] == [90, 14, 51, 1, 50, 211, 0, 4]
    assert got[1] == " ".join(other[30:41]) + "\ntail  of it" and got[2] == texts[2]


def test_views_teach_each_other():
    draw = np.random.default_rng(2)
    y = draw.integers(0, 2, 600).astype(float)
    a, b = (np.stack([y + draw.normal(0, s, 600), draw.normal(size=600)], 1) for s in (0.3, 0.5))
    known = np.where(np.arange(600) < 100, y, np.nan)
    assert ((quality.cotrain(a, b, known).rate(a, b) > 0.5) == y)[100:].mean() > 0.95
    assert quality.cotrain(a, b, np.full(600, np.nan)).rate(a, b).min() > 0.99


def test_mix_reaches_targets(docs):
    got = mixing.mix_sources(docs).collect()
    for source in {r["source"] for r in got}:
        rows = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= max(r["size"] for r in rows)
        assert all(r["taken"] in {k * r["size"] for k in range(4)} for r in rows)
    assert math.isclose(sum({r["source"]: r["target"] for r in got}.values()), sum(r["size"] for r in got))
    assert mixing.mix_sources(docs.limit(0)).count() == mixing.mixed_documents(docs.limit(0)).count() == 0


def test_stretches_hold_every_window_once_and_equal_windows_share_a_fingerprint(spark):
    shared, other = passage(60, 120).split(), passage(61, 900).split()
    texts = [" ".join(other[:400] + shared + other[400:500]), " ".join(other[500:777] + shared), "one " * 130, "too short"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    got, prints = line_dedup._stretches(rows, 50).collect(), {}
    for r in got:
        assert 0 < r["n"] <= 35
        for i in range(r["first"], r["first"] + r["n"]):
            assert prints.setdefault((r["row"], i), r["print"]) == r["print"]
    assert len(prints) == sum(r["n"] for r in got) == sum(max(0, len(t.split()) - 49) for t in texts)
    assert all(prints[0, 400 + i] == prints[1, 277 + i] for i in range(71))
    assert len(got) < len(prints) / 2 + 81


def test_only_texts_that_a_join_may_need_are_shuffled(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row")
    few = rows.where("row % 100 = 7")
    left = {r["row"] for r in rows.where(line_dedup._perhaps_in(few)).collect()}
    assert {r["row"] for r in few.collect()} <= left and len(left) < 300
    assert rows.where(line_dedup._perhaps_in(few.limit(0))).count() == 0
