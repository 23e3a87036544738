"""Phrases whose words occur together more often than chance explains.

Texts are gathered in shards. Each keeps an index of its words in both directions (the
Burrows-Wheeler transform of the text and of the reversed text), in which the occurrences of
a phrase are one interval. A phrase is extended by a word on the left by following its interval's
preceding words, and the interval in the other index tells which words follow it. So a shard
lists its phrases with counts and neighbours without looking at a text again.

Counts are summed over all shards, so they are exact. To list few phrases in vain, the shards first learn
which words and then which word pairs are frequent in the whole corpus: every part of a
frequent phrase is frequent.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, scalar
from .text import FOLD_CASE, bound_batches, gather

#: A-Z in lower case, and one mark for every character that ends a piece of text.
_PIECES = bytes(ord(".") if chr(i) in ".,;:!?\n\v\f\r" else c for i, c in enumerate(FOLD_CASE))
_LOW = (1 << 31) - 1
#: Occurrences of phrases looked at together, few enough to need little memory beside the index.
_PORTION = 1 << 17
_SHARD = "shard long, lang string, words array<string>, counts array<long>, before binary, after binary"


def tokens(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers from 1, 0 where a piece ends, and the word of each number.

    The numbers begin and end with 0.
    """
    pieces, waiting, size = [], [b"."], 0
    for i, text in enumerate(texts):
        waiting += text.encode("utf-8", "replace").translate(_PIECES).replace(b".", b" . ").split()
        waiting.append(b".")
        if len(waiting) > 1 << 17 or i == len(texts) - 1:  # few words at a time as Python objects
            pieces.append(pa.array(waiting, pa.binary()))
            waiting = []
    told = pa.chunked_array(pieces or [waiting], pa.binary()).combine_chunks().dictionary_encode()
    numbers = told.indices.to_numpy()
    repeated = np.append(False, (numbers[1:] == 0) & (numbers[:-1] == 0))
    return numbers[~repeated], told.dictionary.cast(pa.string())


def preceding(numbers: np.ndarray) -> np.ndarray:
    """Burrows-Wheeler transform: sort all positions by the words from there on, and tell the word before each.

    Every end of a piece counts as a word of its own, so comparisons stop there. The order is
    found by doubling the sorted length, for the positions still tied.
    """
    ends, n = numbers == 0, len(numbers)
    before = np.cumsum(np.bincount(numbers))
    rank = np.where(ends, np.cumsum(ends) - 1, before[numbers - 1]).astype(np.int32)
    tied, step = np.flatnonzero(~ends).astype(np.int32), 1
    while len(tied):
        key = rank[tied] * np.int64(n) + rank[tied + step]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        del order
        new = np.append(True, key[1:] != key[:-1])
        key = (key // n).astype(np.int32)  # the rank shared so far
        old = np.append(True, key[1:] != key[:-1])
        at = np.arange(len(tied), dtype=np.int32)
        rank[tied] = key + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * old)
        tied, step = tied[~(new & np.append(new[1:], True))], step * 2
    found = np.empty_like(numbers)
    found[rank] = np.roll(numbers, 1)
    return found


class PhraseIndex:
    """The word before and the word after each occurrence, in the orders described above.

    ``first`` and ``second``: the pairs of words that phrases may be made of.
    """

    def __init__(self, before: np.ndarray, after: np.ndarray, first: np.ndarray, second: np.ndarray):
        self.before, self.after = before, after
        count = np.bincount(before)
        both, pairs = pair(np.repeat(np.arange(len(count), dtype=np.int32), count), before), np.sort(pair(second, first))
        self.known = np.append(pairs, -1)[np.searchsorted(pairs, both)] == both
        self.row = np.empty(len(before), np.int32)
        self.row[np.argsort(before, kind="stable")] = np.arange(len(before), dtype=np.int32)

    def words(self, chosen: np.ndarray) -> dict:
        """The intervals of single words."""
        count = np.bincount(self.before)
        start = (np.cumsum(count) - count)[chosen].astype(np.int32)
        return {"phrase": chosen[:, None].astype(np.int32), "start": start, "other": start, "n": count[chosen].astype(np.int32)}

    def longer(self, spans: dict) -> dict:
        """The phrases one word longer on the left whose first two words are one of the pairs.

        ``left`` and ``right``: the word that stands before every occurrence of a phrase, and that after each; 0 if they differ.
        """
        found = [self._longer(part) for part in _portions(spans)]
        return {name: np.concatenate([part[name] for part in found]) for name in found[0]}

    def _longer(self, spans: dict) -> dict:
        row = gather(np.arange(len(self.before), dtype=np.int32), spans["start"], spans["n"])
        of, word = np.repeat(np.arange(len(spans["n"])), spans["n"]), self.before[row]
        key = pair(of, word)
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        n, of, word, row = np.diff(np.append(first, len(of))), of[first], word[order[first]], row[order[first]]
        # in the other index, the interval is cut up in the order of the words before
        interval = np.append(0, np.cumsum(spans["n"]))[of]
        other = spans["other"][of] + first - interval
        known = self.known[row]
        longer = {"phrase": np.column_stack((word, spans["phrase"][of]))[known], "start": self.row[row[known]],
                  "other": other[known].astype(np.int32), "n": n[known].astype(np.int32)}
        return longer | {"left": _constant(self.before, longer["start"], longer["n"]),
                         "right": _constant(self.after, longer["other"], longer["n"])}


def _portions(spans: dict) -> Iterator[dict]:
    """The intervals in portions of about as many occurrences; at least one."""
    edges = np.flatnonzero(np.diff(np.cumsum(spans["n"], dtype=np.int64) // _PORTION)) + 1
    for a, b in zip([0, *edges], [*edges, len(spans["n"])]):
        yield {name: values[a:b] for name, values in spans.items()}


def _constant(words: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The one word in each interval; 0 where there are several."""
    if not len(start):
        return words[:0]
    near, begin = gather(words, start, count), np.cumsum(count) - count
    lowest = np.minimum.reduceat(near, begin)
    return np.where(lowest == np.maximum.reduceat(near, begin), lowest, 0)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Two numbers below 2**31 as one; so many frequent words can be told apart."""
    return (a.astype(np.int64) << 31) | b


def _pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then all next ones: the highest are mostly zero and compress to nothing."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One shard at a time, its lists as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            yield {k: v.values.to_numpy() if isinstance(v, pa.ListScalar) else v.as_py() for k, v in row.items()}


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Index the texts of each language in shards of limited size."""
    waiting, size, made = defaultdict(list), defaultdict(int), TaskContext.get().partitionId() << 32

    def shard(lang: str) -> pa.RecordBatch:
        nonlocal made
        made += 1
        numbers, words = tokens(waiting.pop(lang))
        size.pop(lang)
        # the reversed text, with the end of a piece last again
        packed = [_pack(preceding(t)) for t in (numbers, np.roll(numbers[::-1], -1) if len(numbers) > 1 else numbers)]
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([made - 1], pa.int64()), "lang": pa.array([lang]),
            "words": pa.array([words[1:].to_pylist()], pa.list_(pa.string())),
            "counts": pa.array([np.bincount(numbers, minlength=len(words))[1:]], pa.list_(pa.int64())),
            "before": pa.array(packed[:1], pa.binary()), "after": pa.array(packed[1:], pa.binary())})

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            waiting[lang].append(text.as_py())
            size[lang] += len(waiting[lang][-1])
            if size[lang] >= shard_bytes:
                yield shard(lang)
    for lang in [*waiting]:
        yield shard(lang)


def _deal(shard: int, keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Rows of small numbers, packed column by column into one row for each bucket of keys."""
    bucket = _bucket(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    found, begin = np.unique(bucket[order], return_index=True)
    packed = [pa.array([_pack(part) for part in np.split(c[order], begin[1:])][:len(found)], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), shard)), *packed], ["bucket", "shard", *columns])


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys * 0x9E3779B97F4A7C1 >> 31) % buckets).astype(np.int32)


def _unpacked(bucket: pa.Table, columns: list[str]) -> list[np.ndarray]:
    return [np.concatenate([_unpack(packed) for packed in bucket.column(c).to_pylist()]) for c in columns]


def _shares(shards: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """Rows as one row for each shard, with lists."""
    order = np.argsort(shards, kind="stable")
    found, begin = np.unique(shards[order], return_index=True)
    ends = pa.array(np.append(begin, len(order)).astype(np.int32))
    lists = {k: pa.ListArray.from_arrays(ends, pa.array(c[order].astype(np.int64))) for k, c in columns.items()}
    return {"shard": pa.array(found, pa.int64())} | lists


def _vocabulary(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal each shard's words over buckets."""
    for batch in batches:
        for i in range(batch.num_rows):
            words, counts = (batch.column(c)[i].values for c in ("words", "counts"))
            bucket = _bucket(np.fromiter((zlib.crc32(w.encode()) for w in words.to_pylist()), np.int64, len(words)), buckets)
            order = np.argsort(bucket, kind="stable")
            found, begin = np.unique(bucket[order], return_index=True)
            ends = pa.array(np.append(begin, len(order)).astype(np.int32))
            order = pa.array(order)
            lists = [pa.ListArray.from_arrays(ends, c) for c in (words.take(order), counts.take(order), order)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array([batch.column(c)[i].as_py()] * len(found), t)
                                                                 for c, t in (("shard", pa.int64()), ("lang", pa.string()))), *lists],
                                             ["bucket", "shard", "lang", "words", "counts", "places"])


def _frequent_words(bucket: pa.Table, min_count: int, buckets: int) -> pa.Table:
    """Sum a bucket's words over all shards and number the frequent ones.

    Returns a row for each language with its frequent words, and one for each shard with the places it has them at.
    """
    words, counts, places = (bucket.column(c).combine_chunks().flatten() for c in ("words", "counts", "places"))
    size = pc.list_value_length(bucket.column("words")).to_numpy()
    lang, word = bucket.column("lang").combine_chunks().dictionary_encode(), words.dictionary_encode()
    key = np.repeat(lang.indices.to_numpy().astype(np.int64), size) * len(word.dictionary) + word.indices.to_numpy()
    distinct, told = np.unique(key, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, told, counts.to_numpy())
    frequent = total >= min_count
    ids = np.where(frequent, 1 + bucket.column("bucket")[0].as_py() + buckets * (np.cumsum(frequent) - 1), 0)
    keep = np.flatnonzero(frequent[told])
    shares = _shares(np.repeat(bucket.column("shard").to_numpy(), size)[keep], {"place": places.to_numpy()[keep], "id": ids[told[keep]]})
    of_lang, place = np.divmod(distinct[frequent], max(1, len(word.dictionary)))
    names = _shares(of_lang, {"n": total[frequent], "id": ids[frequent], "word": place})
    spelled = pa.ListArray.from_arrays(names["word"].offsets, word.dictionary.take(names["word"].values))
    names = pa.table({"lang": lang.dictionary.take(names["shard"]), "word": spelled, "n": names["n"], "id": names["id"]})
    return pa.concat_tables([names, pa.table(shares)], promote_options="default").select(["shard", "lang", "word", "n", "place", "id"])


def _pairs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs of frequent words in each shard; needs no index of the reversed text."""
    for r in _rows(batches):
        before, ids = _unpack(r["before"]), np.zeros(r["size"] + 1, np.int64)
        ids[r["place"] + 1] = r["id"]
        second = np.repeat(np.arange(r["size"] + 1), np.bincount(before, minlength=r["size"] + 1))
        both = (ids[before] > 0) & (ids[second] > 0)
        pairs, n = np.unique(pair(ids[before[both]], ids[second[both]]), return_counts=True)
        yield _deal(r["shard"], pairs, buckets, {"a": pairs >> 31, "b": pairs & _LOW, "n": n})


def _frequent_pairs(bucket: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's pairs over all shards, and tell each shard which of its pairs are frequent."""
    a, b, n = _unpacked(bucket, ["a", "b", "n"])
    shard = np.repeat(bucket.column("shard").to_numpy(), [len(x) // 4 for x in bucket.column("a").to_pylist()])
    _, told = np.unique(pair(a, b), return_inverse=True)
    keep = np.flatnonzero(np.bincount(told, n)[told] >= min_count)
    return pa.table(_shares(shard[keep], {"a": a[keep], "b": b[keep]}))


def _phrases(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts and constant neighbours of each shard's phrases made of frequent pairs."""
    for r in _rows(batches):
        ids, order = np.zeros(r["size"] + 1, np.int32), np.argsort(r["id"])
        ids[r["place"] + 1] = r["id"]
        first, second = (r["place"][order][np.searchsorted(r["id"][order], r[c])] + 1 for c in "ab")
        index = PhraseIndex(_unpack(r["before"]), _unpack(r["after"]), first, second)
        spans = index.words(np.unique(second))
        for length in range(2, longest + 1):
            spans = index.longer(spans)
            words = [ids[spans["phrase"][:, i]] if i < length else np.zeros(len(spans["n"]), np.int32) for i in range(longest)]
            keys = np.zeros(len(spans["n"]), np.int64)
            for i, w in enumerate(words):
                keys += w.astype(np.int64) * (2 * i + 1) << 7 * i
            columns = {f"w{i}": w for i, w in enumerate(words)} | {"n": spans["n"], "left": ids[spans["left"]], "right": ids[spans["right"]]}
            yield _deal(r["shard"], keys, buckets, columns)


def _frequent_phrases(bucket: pa.Table, min_count: int, longest: int) -> pa.Table:
    """Sum a bucket's phrases over all shards; ``inside``: a phrase has one and the same neighbour everywhere."""
    *words, n, left, right = _unpacked(bucket, [*(f"w{i}" for i in range(longest)), "n", "left", "right"])
    order = np.lexsort(words)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for w in words:
        w[:] = w[order]
        new[1:] |= w[1:] != w[:-1]
    begin = np.flatnonzero(new)
    total = np.add.reduceat(n[order].astype(np.int64), begin)
    constant = [(np.minimum.reduceat(c[order], begin) == np.maximum.reduceat(c[order], begin)) & (c[order][begin] > 0)
                for c in (left, right)]
    keep = np.flatnonzero(total >= min_count)
    phrases = np.column_stack([w[begin[keep]] for w in words]).astype(np.int64)
    ends = pa.array(np.append(0, np.cumsum((phrases > 0).sum(1))).astype(np.int32))
    return pa.table({"phrase": pa.ListArray.from_arrays(ends, pa.array(phrases[phrases > 0])), "a": total[keep],
                     "inside": (constant[0] | constant[1])[keep]})


def _lists(parts: DataFrame, *columns: str) -> DataFrame:
    """Each shard's lists from all buckets as one; they are no longer than the shard."""
    found = parts.groupBy("shard").agg(F.collect_list(F.struct(*columns)).alias("parts"))
    return found.select("shard", *(F.flatten(f"parts.{c}").alias(c) for c in columns))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 shard_bytes: int = 8 << 20, bucket_rows: int = 1 << 21) -> DataFrame:
    """The best-scoring phrases of each language.

    Texts are lower-cased (A-Z), cut into pieces at .,;:!? and line ends, and those at spaces and
    tabs into words. A phrase of 2 to ``longest`` words with at least ``min_count`` occurrences (a)
    is cut in two where that scores lowest: 1000 * a * n / (l * r), rounded down, with l and r the counts
    of the two parts and n that of all words of the language. A phrase that only occurs inside one
    longer phrase is left out. NULL languages count as ``und``, NULL texts as empty; rows with
    equal texts all count. A new shard begins after ``shard_bytes`` of text, and words and phrases are summed in buckets of about ``bucket_rows``;
    the result doesn't depend on these.

    Returns (lang, rank, phrase, a, l, r, n, score). Equal scores rank by count, then by phrase.
    """
    bound_batches(docs.sparkSession)
    told = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    index = materialize(told.mapInArrow(lambda b: _shards(b, shard_bytes), _SHARD), large_rows=True)
    totals = index.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c)).alias("total"))

    # enough buckets even if no two words of the corpus were alike
    buckets = 1 + (scalar(totals.agg(F.sum("total")))[0] or 0) // bucket_rows
    told = index.select("shard", "lang", "words", "counts").mapInArrow(
        lambda b: _vocabulary(b, buckets),
        "bucket int, shard long, lang string, words array<string>, counts array<long>, places array<long>")
    told = materialize(told.groupBy("bucket").applyInArrow(
        lambda t: _frequent_words(t, min_count, buckets),
        "shard long, lang string, word array<string>, n array<long>, place array<long>, id array<long>"))
    words = told.where("shard is null").select("lang", F.inline(F.arrays_zip("word", "n", "id")))
    places = _lists(told.where("shard is not null"), "place", "id")

    shard = index.withColumn("size", F.size("words")).drop("words", "counts", "lang").join(places, "shard")
    pairs = shard.drop("after").mapInArrow(lambda b: _pairs(b, buckets), "bucket int, shard long, a binary, b binary, n binary")
    pairs = pairs.groupBy("bucket").applyInArrow(lambda t: _frequent_pairs(t, min_count), "shard long, a array<long>, b array<long>")
    pairs = _lists(pairs, "a", "b")

    columns = ", ".join(f"{c} binary" for c in (*(f"w{i}" for i in range(longest)), "n", "left", "right"))
    found = shard.join(pairs, "shard").mapInArrow(lambda b: _phrases(b, longest, longest * buckets), f"bucket int, shard long, {columns}")
    phrases = materialize(found.groupBy("bucket").applyInArrow(
        lambda t: _frequent_phrases(t, min_count, longest), "phrase array<long>, a long, inside boolean"))
    return _ranked(phrases.where(~F.col("inside") | (F.size("phrase") == longest)), phrases, words, totals, top)


def _ranked(chosen: DataFrame, phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score the chosen phrases by their weakest cut and keep each language's best."""
    counts = words.select(F.array("id").alias("part"), "n").union(phrases.select("phrase", "a"))
    size = F.size("phrase")
    cuts = (chosen.join(words.select(F.col("id").alias("first"), "lang"), F.col("phrase")[0] == F.col("first")).join(totals, "lang")
            .select("lang", "phrase", "a", "total", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("head", F.slice("phrase", F.lit(1), F.col("k")))
            .withColumn("tail", F.slice("phrase", F.col("k") + 1, size - F.col("k"))))
    cuts = (cuts.join(counts.select(F.col("part").alias("head"), F.col("n").alias("l")), "head")
            .join(counts.select(F.col("part").alias("tail"), F.col("n").alias("r")), "tail"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    cuts = cuts.select("*", (exact["a"] * 1000 * exact["total"]).cast("decimal(38,0)").alias("above"), (exact["l"] * exact["r"]).alias("below"))
    best = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a")]
    by_lang = Window.partitionBy("lang")
    best = (best.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
            .withColumn("rank", F.rank().over(by_lang.orderBy(*order))).where(F.col("rank") <= top))
    # only now the words themselves, to order equal ones
    told = (best.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
            .groupBy("phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text")))
    return (best.join(told, "phrase").withColumn("rank", F.row_number().over(by_lang.orderBy(*order, "text")).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))
