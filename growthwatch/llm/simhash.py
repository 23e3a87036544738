"""Near-duplicate documents by SimHash, linked through shared neighbours in the space of fingerprints.

Two fingerprints that differ in at most 2r bits have a value half way between them, at
most r bits from each. So every fingerprint emits all variants within r bits, equal
variants meet, and whoever shares a variant is a near-duplicate. The variants (2,081 for
r = 2 and 64 bits) are not shuffled one by one: a fingerprint is sent once to each bucket
that any of its variants falls into, and the bucket's task lists those variants itself.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize, scalar
from .text import bound_batches, free_name, words

BITS = 64
SEED = 42
#: About so many variants are compared in one task at a time (8 bytes each).
VARIANTS_PER_BUCKET = 1 << 23


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles: a bit is set if it is set in over half of their hashes.

    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    last = max(1, len(found) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + shingle]), SEED)
                  for i in range(at, min(last, at + (1 << 16)))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > last).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: Column, text: str = "text", shingle: int = 4) -> DataFrame:
    """(key, fingerprint) of every row of ``docs``, the fingerprint as a signed 64-bit number."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    bound_batches(docs.sparkSession)
    given = docs.select(key.alias("key"), F.col(text).alias("text"))
    return given.mapInArrow(each, f"key {given.dtypes[0][1]}, fingerprint long")


def _flips(radius: int) -> np.ndarray:
    """Every 64-bit mask with at most ``radius`` bits set."""
    return np.array([sum(1 << i for i in c) for r in range(radius + 1)
                     for c in itertools.combinations(range(BITS), r)], np.uint64)


def _fold(values: np.ndarray, width: int) -> np.ndarray:
    """The bucket of a value: its bits xor-ed into ``width`` bits."""
    out = np.zeros_like(values)
    for k in range(0, BITS, width):
        out ^= values >> np.uint64(k)
    return out & np.uint64((1 << width) - 1)


def _fold_column(value: Column, width: int) -> Column:
    out = F.lit(0).cast("long")
    for k in range(0, BITS, width):
        out = out.bitwiseXOR(F.shiftrightunsigned(value, k))
    return out.bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def links_in_bucket(prints: np.ndarray, bucket: int, radius: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``prints`` that share a variant in this bucket, as a forest: at most one link for each.

    A variant's owners all lie within 2 * radius of each other, so linking each to the
    smallest of them loses nothing and keeps dense groups from becoming all pairs.
    """
    masks = _flips(radius)
    offsets = _fold(masks, width)
    away = _fold(prints, width) ^ np.uint64(bucket)
    parts = [(np.flatnonzero(away == o), masks[offsets == o]) for o in np.unique(away)]
    parts = [(i, m) for i, m in parts if len(i) and len(m)]
    none = np.empty(0, np.uint64)
    if not parts:
        return none, none
    variants = np.concatenate([(prints[i][:, None] ^ m).ravel() for i, m in parts])
    variants.sort()
    shared = np.unique(variants[1:][variants[1:] == variants[:-1]])
    del variants
    if not len(shared):
        return none, none
    mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(BITS - 22)
    seen = np.zeros(1 << 22, bool)
    seen[(shared * mix) >> shift] = True
    owners, keys = [], []
    for i, m in parts:
        rows = max(1, (1 << 20) // len(m))
        for at in range(0, len(i), rows):
            v = (prints[i[at:at + rows]][:, None] ^ m).ravel()
            hit = np.flatnonzero(seen[(v * mix) >> shift])
            place = np.minimum(np.searchsorted(shared, v[hit]), len(shared) - 1)
            real = shared[place] == v[hit]
            owners.append(i[at + hit[real] // len(m)])
            keys.append(place[real])
    owner, key = np.concatenate(owners), np.concatenate(keys)
    order = np.lexsort((owner, key))
    owner, key = owner[order], key[order]
    head = owner[np.searchsorted(key, key)]
    near = np.bitwise_count(prints[owner] ^ prints[head]) <= 2 * radius
    pairs = np.unique(owner[near] * len(prints) + head[near])
    owner, head = pairs // len(prints), pairs % len(prints)
    root = np.arange(len(prints))
    while True:
        low = np.minimum(root[owner], root[head])
        new = root.copy()
        for ends in (owner, head, root[owner], root[head]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(prints)))
    return prints[moved], prints[root[moved]]


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    ``max_distance`` must be even. The number of buckets follows the number of
    fingerprints, so a task's share stays the same at any size.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even, so that half of it is a whole number of bits")
    radius = max_distance // 2
    masks = _flips(radius)
    count = scalar(prints.agg(F.count(F.lit(1)).alias("n")))["n"]
    width = min(30, max(6, math.ceil(math.log2(max(1, count * len(masks) / VARIANTS_PER_BUCKET)))))
    offsets = [int(o) for o in np.unique(_fold(masks, width))]

    def link(table: pa.Table) -> pa.Table:
        values = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        a, b = links_in_bucket(values, table.column("bucket")[0].as_py(), radius, width)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    away = F.explode(F.array(*[F.lit(o).cast("long") for o in offsets]))
    return (prints.select("fingerprint", away.alias("away"))
            .select("fingerprint", _fold_column(F.col("fingerprint"), width).bitwiseXOR(F.col("away")).alias("bucket"))
            .groupBy("bucket").applyInArrow(link, "a long, b long"))


def _rooted(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, first, root): each fingerprint's smallest key, and the fingerprint that stands for its group."""
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("first")))
    found = connected_components(fingerprint_links(groups, max_distance))
    return (groups.join(found.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    component_id is the smallest doc_id reachable over such links, its own included.
    NULL, empty and blank texts share fingerprint 0 and are linked like any other.
    Repeated rows come back as often as given; a NULL doc_id stays NULL and never names
    a group unless all ids of the group are NULL. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, F.col(doc_id).cast("long"), text, shingle))
    rooted = _rooted(prints, max_distance)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                            max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id, once.

    Rows are told apart by their place, not by their id, so ids may be missing or given
    several times. A document without an id stays only where its whole group has none.
    """
    place = free_name(docs, "_row")
    rows = materialize(docs.withColumn(place, F.monotonically_increasing_id()))
    number = F.col(doc_id).cast("long")
    key = F.struct(number.isNull().alias("unnamed"), number.alias("id"), F.col(place).alias("row"))
    rooted = _rooted(materialize(fingerprints(rows, key, text, shingle)), max_distance)
    first = rooted.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias(place))
    return rows.join(first, place, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
