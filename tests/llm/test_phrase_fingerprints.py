"""Phrase fingerprints against a plain parser and exact set overlap, on made-up texts."""

import hashlib
import random

import pytest

from growthwatch.llm import phrase_fingerprints


def passage(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(n))


def phrases(text):
    found, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


TEXTS = ["", None, "a", "aaaa", "naïve 𝒳 text", passage(1, 300), passage(1, 300), passage(2, 40), "same " * 2000, passage(3, 20_000),
         *(passage(s, 60) for s in range(4, 40))]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_every_text_is_compared_with_its_edit_and_the_next(spark, partitions):
    rows = [(i * 3, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, None), (None, "no id", 2, None)]
    texts = [r[1] or "" for r in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string, part int, `row` string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = phrase_fingerprints.compare_with_next(df).collect()
        assert phrase_fingerprints.compare_with_next(df.limit(0)).count() == 0
        alone = phrase_fingerprints.compare_with_next(df.where("doc_id = 15")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got.sort(key=lambda r: (r["row"]["doc_id"] is None, r["row"]["doc_id"]))
    assert len(got) == len(rows) and alone[0]["near_next"] == 1.0 and alone[0]["near_edited"] < 1
    for r, text, other in zip(got, texts, texts[1:] + texts[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + other[:quarter]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["edited_fingerprint"] == phrase_fingerprints.fingerprint(list(phrases(edited))).astype(">u4").tobytes()
        for near, second in ((r["near_edited"], phrases(edited)), (r["near_next"], phrases(other))):
            first = phrases(text)
            exact = len(first & second) / len(first | second) if first | second else 1.0
            small = max(len(first), len(second)) < phrase_fingerprints.SIZE
            assert abs(near - exact) < (1e-9 if small else 0.25)
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[5]["near_next"] == 1.0 and got[0]["fingerprint"] == b""


def test_estimates_are_right_on_average():
    errors = []
    for s in range(200):
        base, other = passage(s, 300), passage(s + 1000, 300)
        a, b = phrases(base), phrases(base[:len(base) * (s % 10) // 10] + other)
        near = phrase_fingerprints.likeness(*(phrase_fingerprints.fingerprint(sorted(x)) for x in (a, b)))
        errors.append(near - len(a & b) / len(a | b))
    assert abs(sum(errors) / 200) < 0.02 and sum(map(abs, errors)) / 200 < 0.06
