"""Token ids on disk, each in as few bits as the vocabulary needs.

The files are Parquet tables of blocks. A block holds whole documents: their ids and
token counts, and one binary with all their token ids, ``width`` bits each, most
significant bit first. Token n of a block starts at bit n * width, so any stretch can be
read without the rest, and numpy unpacks a block at once.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import bound_batches, distinct_words, gather, portions

#: A block is closed once it has so many tokens.
BLOCK_TOKENS = 1 << 19
#: A worker remembers the ids of so many words.
REMEMBERED = 1_000_000
#: Texts are encoded in portions of about so many bytes, so that each word is looked up once in many texts.
PORTION = 8 << 20
#: Marks that tokenizers commonly cut off a word. An apostrophe may belong to it.
MARKS = string.punctuation.replace("'", "").encode()

_ENCODERS: dict[str, "WordEncoder"] = {}


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, the last byte filled up with zeros."""
    raw = np.ascontiguousarray(ids, ">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, 4 - width // 8:].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 32 - width:]).tobytes()


def unpack(packed: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from number ``start`` on, reading only the bytes that hold them."""
    first, last = start * width, (start + count) * width
    raw = np.frombuffer(packed, np.uint8, (last + 7) // 8 - first // 8, first // 8)
    out = np.zeros((count, 4), np.uint8)
    if width % 8 == 0:
        out[:, 4 - width // 8:] = raw.reshape(count, width // 8)
    else:
        bits = np.zeros((count, 32), np.uint8)
        bits[:, 32 - width:] = np.unpackbits(raw)[first % 8:first % 8 + count * width].reshape(count, width)
        out = np.packbits(bits, axis=1)
    return out.view(">u4").ravel().astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizers file, each distinct word once where words don't affect each other.

    That holds for tokenizers that drop white space; a few probes find out. Other
    tokenizers get whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        probe = "It's 3 o'clock,  (naïve) co-op.\tΣίσυφος\n1st ...end "
        self.by_word = self._encode([probe])[0] == b"".join(self._encode(self._words(probe)))
        upper = string.ascii_uppercase
        self.folds_case = self._encode([upper]) == self._encode([upper.lower()])
        marks = MARKS.decode()
        runs = [*marks, marks, "$$$", ".**"]
        word, *marks = self._encode(["ab", *runs])
        self.splits_marks = self._encode([f"ab{r}" for r in runs]) == [word + m for m in marks]
        self.known: dict[bytes, bytes] = {}

    def _only_letters(self, word: str) -> bool:
        """Whether the tokenizer sees nothing but letters; it may turn one into a letter and an accent."""
        if not word.isascii() and self.tokenizer.normalizer is not None:
            word = self.tokenizer.normalizer.normalize_str(word)
        return word.isalpha()

    @staticmethod
    def _words(text: str) -> list[str]:
        return [w.decode() for w in text.encode().split()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and the ids of all texts one after the other. NULL has none."""
        if not (self.by_word and self.folds_case):
            found = self._encode([t or "" for t in texts.to_pylist()])
            return np.array([len(f) // 4 for f in found], np.int64), np.frombuffer(b"".join(found), np.uint32)
        words, place, distinct = distinct_words(texts)
        found = self._ids(distinct.tolist())
        size = np.array([len(f) // 4 for f in found], np.int64)
        ids = gather(np.frombuffer(b"".join(found), np.uint32), (np.cumsum(size) - size)[place], size[place])
        upto = np.concatenate(([0], np.cumsum(size[place])))
        return np.diff(upto[np.cumsum(words)], prepend=0), ids

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. A new word of letters with marks behind it is looked up in these two parts."""
        known = self.known
        found = list(map(known.get, words))
        missing = [i for i, f in enumerate(found) if f is None]
        if not missing:
            return found
        parts, new = [], set()
        for i in missing:
            word = words[i]
            stem = word.rstrip(MARKS) if self.splits_marks else word
            if len(stem) < len(word) and self._only_letters(stem.decode("utf-8", "replace")):
                parts.append((i, stem, word[len(stem):]))
                new.update(parts[-1][1:])
            else:
                new.add(word)
        new = [w for w in new if w not in known]
        fresh = dict(zip(new, self._encode([w.decode("utf-8", "replace") for w in new])))
        for i, *pair in parts:
            fresh[words[i]] = b"".join(fresh[p] if p in fresh else known[p] for p in pair)
        for i in missing:
            found[i] = fresh[words[i]]
        if len(known) < REMEMBERED:
            known.update(fresh)
        return found


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _blocks(tokenizer: str, end_id: int, block_tokens: int) -> Callable:
    names = ["part", "block", "first_token", "width", "doc_ids", "n_tokens", "tokens"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known, end = TaskContext.get().partitionId(), encoder(tokenizer), np.array([end_id], np.uint32)
        width = max(known.width, int(end_id).bit_length())
        number = first = 0
        ids, sizes, tokens, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], t) for v, t in zip(
                (part, number, first, width, ids, sizes, pack(np.concatenate(tokens), width)), types)], names)

        types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for rows in portions(batch, 1, PORTION):
                count, found = known.encode(rows.column(1))
                for doc_id, text in zip(rows.column(0).to_pylist(), np.split(found, np.cumsum(count)[:-1])):
                    ids.append(doc_id)
                    sizes.append(len(text) + 1)
                    tokens += [text, end]
                    held += sizes[-1]
                    if held >= block_tokens:
                        yield close()
                        number, first = number + 1, first + held
                        ids, sizes, tokens, held = [], [], [], 0
        if ids:
            yield close()
    return blocks


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is a tokenizers file that every executor can read. NULL texts are empty
    and have the end id alone. Documents without an id come first; repeated ids stand next
    to each other. Other columns are ignored. An empty table gives a table without blocks.
    """
    bound_batches(docs.sparkSession)
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(tokenizer, end_id, block_tokens), "part int, block int, first_token long, width int, "
                 "doc_ids array<long>, n_tokens array<long>, tokens binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at ``path``.

    start counts the ids of all documents before it. ids_crc32 is the checksum of the
    document's ids as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["n_tokens"], np.int64)
                at = np.concatenate(([0], np.cumsum(sizes)))
                ids = unpack(block["tokens"], block["width"], int(at[-1])).astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pa.record_batch([pa.array(np.full(len(sizes), block["part"], np.int32)),
                                       pa.array(block["doc_ids"], pa.int64()), pa.array(at[:-1] + block["first_token"]),
                                       pa.array(sizes), pa.array(sums, pa.int64())],
                                      ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                      .alias("n"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = files.mapInArrow(digest, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"),
                                            "n_tokens", "ids_crc32")
