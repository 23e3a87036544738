"""Find benchmark passages inside documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window can only occur
where all of its shingles occur. So one shingle of each window, the one that is rarest in
the documents, is enough to find every candidate place. Candidates whose window would
start before or end behind the document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .text import WordTable, bound_batches, free_name, portions

#: Shingles are looked up in a bit table of this fixed size before any of them is shuffled.
FILTER_BITS = 1 << 24


def _windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each distinct window of the items: its words, their number, its shingles' hashes, and the items that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = WordTable(batch.column(1).to_pylist())
            runs = {k: table.runs(k) for k in range(1, shingle + 1)}
            rows = []
            for item, first, last in zip(batch.column(0).to_pylist(), table.first, table.first[1:]):
                size = min(window, last - first)
                k = min(shingle, size)
                rows += [(item, table.text(i, size), size, k, runs[k][i:i + size - k + 1].tolist())
                         for i in range(first, last - size + 1) if size]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

    names = ["item_id", "window", "size", "k", "shingles"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    found = items.mapInArrow(cut, "item_id string, window string, size int, k int, shingles array<long>")
    return found.groupBy("window").agg(F.collect_set("item_id").alias("items"), F.first("size").alias("size"),
                                       F.first("k").alias("k"), F.first("shingles").alias("shingles"))


def _filter(hashes: DataFrame) -> np.ndarray:
    """Bit table of the column ``hash``; at most FILTER_BITS / 64 rows reach the driver."""
    bit = hashes.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
    rows = (bit.groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table


def _places(table: WordTable, lengths: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and document of every run of words that may be a wanted shingle, by place."""
    owner = np.repeat(np.arange(len(table.first) - 1), np.diff(table.first))
    found = []
    for k in lengths:
        h = table.runs(k)
        slot = h & (FILTER_BITS - 1)
        at = np.flatnonzero((bits[slot >> 6] >> (slot & 63)) & 1)
        at = at[owner[at] == owner[at + k - 1]]
        found.append((h[at], at))
    h, at = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
    order = np.argsort(at, kind="stable")
    return h[order], at[order], owner[at[order]]


def _count(bits: np.ndarray, lengths: list[int]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in portions(b, 0)):
            h, n = np.unique(_places(WordTable(batch.column(0).to_pylist()), lengths, bits)[0], return_counts=True)
            yield pa.record_batch([pa.array(h), pa.array(n)], ["hash", "n"])
    return count


def _find(bits: np.ndarray, lengths: list[int], window: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in portions(b, 2)):
            table = WordTable(batch.column(2).to_pylist())
            h, at, owner = _places(table, lengths, bits)
            first, last = table.first[owner], table.first[owner + 1]
            start, stop = np.maximum(first, at - window + 1), np.minimum(last, at + window)
            hits = pa.StructArray.from_arrays(
                [pa.array(h), pa.array(at - first), pa.array(start - first),
                 pa.array([table.text(a, b - a) for a, b in zip(start.tolist(), stop.tolist())], pa.string())],
                ["hash", "at", "from", "words"])
            offsets = np.searchsorted(owner, np.arange(len(table.first)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(table.first)),
                                   pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hits)],
                                  ["row", "doc_id", "n_words", "hits"])
    return find


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10,
                  shingle: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every document.

    Words are runs of letters and digits (anything beyond ASCII counts as a letter), A-Z
    lower-cased. A window is ``window`` consecutive words of an item; a shorter item is one
    window. n_hit counts the document's words inside any occurrence of a window, items lists
    the items with such windows, and contaminated says whether there are any. NULL, empty
    and wordless texts have no words and no windows. An item text given twice counts for
    each of its ids; an item without an id still marks words. Repeated documents each get
    their row. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    windows = materialize(_windows(items, window, shingle))
    lengths = sorted(r["k"] for r in windows.select("k").distinct().collect())  # at most ``shingle`` rows
    shingles = windows.select("window", F.posexplode("shingles").alias("offset", "hash"))
    texts = docs.select(F.col(text).alias("text"))
    counts = (texts.mapInArrow(_count(_filter(shingles), lengths), "hash long, n long")
              .groupBy("hash").agg(F.sum("n").alias("n")))
    rarest = (shingles.join(counts, "hash", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "hash", "offset")).alias("rarest"))
              .where("rarest.n > 0"))
    prefixes = materialize(windows.drop("shingles", "k").join(rarest, "window")
                           .select("rarest.hash", "rarest.offset", "window", "items", "size"))
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                                   F.col(text).alias("text"))
                       .mapInArrow(_find(_filter(prefixes), lengths, window),
                                   f"row long, doc_id {docs.select(doc_id).dtypes[0][1]}, n_words long, "
                                   "hits array<struct<hash: long, at: long, from: long, words: string>>"))
    start = F.col("at") - F.col("offset")
    words = F.slice(F.split("words", " "), (F.col("start") - F.col("from") + 1).cast("int"), F.col("size"))
    found = (rows.select("row", "n_words", F.inline("hits")).join(prefixes, "hash")
             .withColumn("start", start).where("start >= from and start + size <= n_words")
             .where(F.array_join(words, " ") == F.col("window"))
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size"))
                                                                     .alias("end")))).alias("spans"),
                                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("n"),
                              F.greatest(s["upto"], x["end"]).alias("upto")), lambda s: s["n"])
    found = found.select("row", covered.alias("n_hit"), "items")
    return (rows.select("row", "doc_id", "n_words").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """``docs`` without those that hold benchmark passages; the others keep all columns.

    A text decides by itself, so documents are matched by id and text checksum, and a
    NULL id is no reason to keep or drop a document.
    """
    key, name = F.xxhash64(F.col(doc_id), F.col(text)), free_name(docs, "_bad")
    keyed = docs.select(key.alias("key"), F.col(text).alias("text"))
    bad = (contamination(keyed, benchmark, "key", "text", **options).where("contaminated")
           .select(F.col("doc_id").alias(name)).distinct())
    return docs.join(bad, key == F.col(name), "left_anti")
