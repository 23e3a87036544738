"""Words of raw texts, as bytes."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()

#: Lower-cases A-Z and leaves every other byte. ``bytes.split()`` then cuts at ASCII white space.
FOLD_CASE = bytes.maketrans(_UPPER, _LOWER)

#: Also turns every ASCII character that is neither a letter nor a digit into a space.
LETTERS_ONLY = bytes(
    c if c >= 128 or chr(c) in string.ascii_lowercase + string.digits else 32
    for c in (FOLD_CASE[i] for i in range(256))
)

#: SQL pattern of a word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _evenly_spaced(text: Column) -> tuple[Column, Column]:
    """The text with its line ends as spaces, and whether other gaps than single ones stand in it."""
    spaced = F.replace(text, F.lit("\n"), F.lit(" "))
    uneven = (text == "") | spaced.startswith(" ") | spaced.endswith(" ")
    for gap in ("  ", "\t", "\v", "\f", "\r"):
        uneven = uneven | spaced.contains(gap)
    return spaced, uneven


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; NULL for NULL.

    Where single spaces or line ends stand between all words, counting those is enough;
    only other texts need the pattern.
    """
    spaced, uneven = _evenly_spaced(text)
    gaps = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(uneven, F.regexp_count(text, F.lit(WORD))).otherwise(gaps + 1)


def split_words(text: Column) -> Column:
    """The words between ASCII white space as an array; NULL for NULL."""
    spaced, uneven = _evenly_spaced(text)
    return F.when(uneven, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).otherwise(F.split(spaced, " "))


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased; none for NULL."""
    return text.encode("utf-8", "replace").translate(FOLD_CASE).split() if text else []


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of many texts, each distinct one told once, with A-Z lower-cased.

    Returns how many words each text has, for every word its place among the distinct
    ones, and these as bytes. NULL has no words.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    told = pc.dictionary_encode(split.flatten())
    place = told.indices.to_numpy(zero_copy_only=False)
    given = pc.binary_length(told.dictionary).to_numpy(zero_copy_only=False)[place] > 0  # white space at the edges
    upto = np.concatenate(([0], np.cumsum(given)))
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
    return np.diff(upto[ends], prepend=0), place[given], told.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)


def gather(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``start`` and hold ``count`` values, one after the other."""
    ends = np.cumsum(count)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound_batches(spark: SparkSession, megabytes: int = 16) -> None:
    """Hand texts to Python in batches of limited size, so that long texts don't pile up in one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))


def portions(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in portions of about ``size`` bytes of the text column, so that work on one stays small."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(length, dtype=np.int64) // size, prepend=0)) if len(length) else []
    edges = sorted({0, *map(int, edges), batch.num_rows})
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


class WordTable:
    """The words of many texts in one byte buffer, one space after each word.

    ``start`` and ``end`` are the words' places in ``buffer``; ``first[i]`` is the number
    of the first word of text i, and ``first[i + 1]`` that after its last.
    """

    def __init__(self, texts: list[str | None], fold: bytes = LETTERS_ONLY):
        raw = [(t or "").encode("utf-8", "replace").translate(fold) for t in texts]
        at = np.cumsum([0] + [len(r) + 1 for r in raw])
        given = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
        inside = given != 32
        before = np.concatenate(([False], inside[:-1])) if len(given) else inside
        self.first = np.searchsorted(np.flatnonzero(inside & ~before), at)
        self.buffer = given[inside | before]
        gaps = np.flatnonzero(self.buffer == 32)
        self.end = gaps
        self.start = np.concatenate(([0], gaps[:-1] + 1)) if len(gaps) else gaps
        self._sums = None

    def text(self, word: int, count: int) -> str:
        """``count`` words from number ``word`` on, joined by spaces."""
        return self.buffer[self.start[word]:self.end[word + count - 1]].tobytes().decode("utf-8", "replace")

    def runs(self, count: int) -> np.ndarray:
        """A 64-bit hash of each run of ``count`` words (runs may cross from one text into the next)."""
        if len(self.start) < count:
            return np.empty(0, np.int64)
        if self._sums is None:
            powers = np.cumprod(np.full(len(self.buffer) + 1, _BASE, np.uint64))
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[self.buffer] * powers[:-1])))
            self._back = np.cumprod(np.full(len(self.buffer) + 1, _INVERSE, np.uint64))
        start, end = self.start[:len(self.start) - count + 1], self.end[count - 1:]
        h = (self._sums[end] - self._sums[start]) * self._back[start]
        h ^= h >> np.uint64(29)
        return (h * np.uint64(2 * count + _BASE)).view(np.int64)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
