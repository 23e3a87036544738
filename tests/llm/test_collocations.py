"""Phrase collocations against a plain count of all phrases, on made-up texts."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from growthwatch.llm import collocations


def expected(docs, min_count, longest, top):
    """Every phrase counted in a dictionary."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if f[q := p[i:i + n]] == a}
        scored = []
        for p in frequent.keys() - inside:
            cut = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-cut[0], -f[p], " ".join(p).encode(), f[p[:cut[1]]], f[p[cut[1]:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("sizes, top", [((1 << 20, 1 << 20), 2000), ((3000, 700), 25)])
def test_phrases_match_a_plain_count(spark, sizes, top):
    draw, docs = random.Random(3), [(None, "a b, a b. A B\ta  b\na b"), ("und", "a b c"), ("xx", None), ("xx", ""), ("xx", " .,. "), ("yy", "one"), ("é", "Ä b " * 9)]
    fixed = ["of course not today", "\x01 in fact b", "new york city", "c++ is; fine", "a a a a a a a"]
    for i in range(300):
        words = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice("abcdefgh") for _ in range(draw.randint(1, 60))]
        docs.append((draw.choice(["en", "en", "en", "de", None]), "".join(w + draw.choice([" "] * 6 + [", ", ".", "\n", "\t"]) for w in words)))
    docs += [("en", "spam spam " * 900), ("en", docs[9][1])] + [("en", "the very same long text of one copy")] * 30
    df = spark.createDataFrame([(i, lang, t, "x") for i, (lang, t) in enumerate(docs)], "shard long, lang string, text string, n string").repartition(5)
    got = sorted(map(tuple, collocations.collocations(df, min_count=5, top=top, shard_bytes=sizes[0], bucket_rows=sizes[1]).collect()))
    assert got == expected(docs, 5, 5, top) and len(got) > 60
    assert collocations.collocations(df.limit(0)).count() == 0


def test_transform_orders_all_positions():
    draw = random.Random(1)
    numbers = np.array([0, *(draw.choice([0, 1, 1, 2, 3]) for _ in range(400)), *[1, 2] * 50, 0])
    ends = np.cumsum(numbers == 0) - 1000  # each end of a piece differs from the others
    told = [int(ends[i]) if not x else int(x) for i, x in enumerate(numbers)]
    order = sorted(range(len(told)), key=lambda i: told[i:])
    assert collocations.preceding(numbers).tolist() == [int(numbers[i - 1]) for i in order]


def test_listing_phrases_needs_little_memory_beside_the_index():
    """Also where every phrase is frequent, as in large corpora."""
    draw, n = np.random.default_rng(2), 500_000
    numbers = np.minimum(draw.zipf(1.3, n), 5000)
    numbers[::12] = 0
    numbers[-1] = 0
    packed = [collocations._pack(collocations.preceding(t)) for t in (numbers, np.roll(numbers[::-1], -1))]
    pairs = np.unique(collocations.pair(numbers[:-1], numbers[1:]))
    pairs = pairs[(pairs >> 31 > 0) & (pairs & (1 << 31) - 1 > 0)]
    shard = {"shard": 0, "before": packed[0], "after": packed[1], "size": 5000, "place": np.arange(5000), "id": np.arange(1, 5001),
             "a": pairs >> 31, "b": pairs & (1 << 31) - 1}
    batch = pa.RecordBatch.from_pylist([shard])
    tracemalloc.start()
    try:
        found = sum(len(part.column("n")[0].as_py()) // 4 for part in collocations._phrases(iter([batch]), 5, 1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > n and peak < 110 * n, peak / n
