"""Fingerprints that tell how well two texts would compress together.

A text is parsed as a Lempel-Ziv compressor does it: each phrase is the shortest stretch that
isn't in the dictionary yet, and enters it. Texts that share long passages share phrases, so
the overlap of two phrase sets tells their likeness. A fingerprint holds the smallest hashes
of the set, from which the overlap of any two sets can be estimated; sets of up to ``SIZE``
phrases are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..operators.keys import default_partitions
from ..session import materialize
from .text import bound_batches

#: Hashes in a fingerprint, 4 bytes each.
SIZE = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FOUND = ("n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")


def parse(text: str, known: set[str]) -> list[str]:
    """Cut ``text`` into phrases that aren't ``known`` yet, which they then are.

    An end that is known already is no new phrase and left out.
    """
    phrases, phrase = [], ""
    for character in text:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            phrases.append(phrase)
            phrase = ""
    return phrases


def fingerprint(phrases: list[str]) -> np.ndarray:
    """The smallest hashes of a set of phrases, ascending."""
    if not phrases:
        return np.empty(0, np.uint32)
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, phrases), np.int64, len(phrases)))
    starts = np.concatenate(([0], ends[:-1]))
    # a phrase's hash is the sum of its characters times powers of a base that begin with 1
    sums = np.add.reduceat((codes + np.uint64(1)) * np.cumprod(np.full(len(codes), _BASE, np.uint64)), starts)
    hashes = sums * np.cumprod(np.full(len(codes) + 1, _INVERSE, np.uint64))[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return np.sort((hashes >> np.uint64(32)).astype(np.uint32))[:SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, from 0 to 1; 1 for two texts without phrases."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    differs = np.append(both[1:] != both[:-1], True)
    shared = ~differs[np.flatnonzero(np.append(True, differs[:-1]))]
    return float((shared[:SIZE] if max(len(a), len(b)) == SIZE else shared).mean())


def edit(text: str, other: str) -> tuple[str, int]:
    """``text`` with its last quarter replaced by as many characters of ``other``'s beginning, and where that begins."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + other[:quarter], len(text) - quarter


class _Parsed:
    """A text, its phrases in order and its fingerprint."""

    def __init__(self, text: str | None):
        self.text, self.known = text or "", set()
        self.phrases = parse(self.text, self.known)
        self.print = fingerprint(self.phrases)

    def beside(self, other: _Parsed) -> tuple:
        """Both fingerprints and likenesses, given the next text. Parsing goes on where the edit begins."""
        edited, cut = edit(self.text, other.text)
        ends = np.cumsum(np.fromiter(map(len, self.phrases), np.int64, len(self.phrases)))
        kept = int(np.searchsorted(ends, cut, "right"))
        self.known.difference_update(self.phrases[kept:])
        after = fingerprint(self.phrases[:kept] + parse(edited[int(ends[kept - 1]) if kept else 0:], self.known))
        return (len(self.text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                self.print.astype(">u4").tobytes(), after.astype(">u4").tobytes(),
                likeness(self.print, after), likeness(self.print, other.print))


def _neighbours(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next one; its first and last rows come out as they are."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    last = None
    for given in batches:
        rows = []
        for i, (part, text) in enumerate(zip(given.column("part").to_pylist(), given.column("text"))):
            row, parsed = given.column("row")[i].as_py(), _Parsed(text.as_py())
            if last is None:
                rows.append((row, *[None] * 6, part, "first", text.as_py()))
            else:
                rows.append((last[0], *last[1].beside(parsed), None, None, None))
            last = row, parsed
        if rows:
            yield batch(rows)
    if last is not None:
        yield batch([(last[0], *[None] * 6, part, "last", last[1].text)])


def _pairs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Compare the two texts of each row."""
    for given in batches:
        for r in given.to_pylist():
            found = (r["row"], *_Parsed(r["text"]).beside(_Parsed(r["next"])))
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(found, schema)], schema=schema)


def compare_with_next(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Fingerprint every text and its edited text, and tell how like they and the next text are.

    The edited text has its last quarter replaced by the beginning of the next one. Rows follow
    each other by ``order``, NULL last, equal ones by a hash of the text; after the last comes the
    first, and a single row follows itself. NULL counts as an empty text, which has an empty
    fingerprint. Returns (row, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next); ``row`` holds all columns but the text, whatever their names.

    Texts move once, to lie in order. Only the first and last text of each partition are
    compared afterwards, across the borders.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    told = docs.select(F.struct(*others).alias("row"), F.col(f"`{order}`").alias("order"), F.col(f"`{text}`").alias("text"))
    keys = [F.col("order").asc_nulls_last(), F.xxhash64("text")]
    told = told.repartitionByRange(default_partitions(spark), *keys).sortWithinPartitions(*keys)
    told = told.select("row", F.spark_partition_id().alias("part"), "text")
    row = told.schema["row"]
    schema = _schema(row, _FOUND)
    open_schema = _schema(row, f"{_FOUND}, part int, place string, text string")
    arrow, open_arrow = to_arrow_schema(schema), to_arrow_schema(open_schema)
    found = materialize(told.mapInArrow(lambda b: _neighbours(b, open_arrow), open_schema))
    # at most one row per partition
    ends = found.where("place = 'first'").select("part", F.col("text").alias("next"))
    wide = Window.orderBy("part")
    ends = ends.select(F.coalesce(F.lag("part").over(wide), F.max("part").over(wide.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).alias("part"), "next")
    borders = found.where("place = 'last'").select("row", "part", "text").join(ends, "part")
    borders = borders.select("row", "text", "next").mapInArrow(lambda b: _pairs(b, arrow), schema)
    return found.where("place is null").select(*schema.names).union(borders)


def _schema(row: StructField, others: str) -> StructType:
    return StructType([row, *StructType.fromDDL(others).fields])
