"""Judge document quality by co-training two classifiers that see different things.

One sees only the text's content, the other only what is known about the page (source,
language, length). Each is sure about some unlabelled documents and teaches those to the
other over several rounds. At the end both are calibrated and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import bound_batches
from .toxicity import labelled_sample

#: Training reads at most so many labelled documents of each class, and as many unlabelled ones.
MOST_LABELLED = 4000
ROUNDS = 3
#: A view teaches the other what it holds for at least this likely.
CONFIDENT = 0.97

#: Kinds of bytes whose neighbourhoods describe a text: lower case, upper case, digit, space, line end,
#: full stop, comma, ! and ?, other ASCII signs, everything beyond ASCII.
_KIND = np.full(256, 9, np.int64)
_KIND[:128] = 8
for _k, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n",
                             ".", ",", "!?")):
    _KIND[[ord(c) for c in _chars]] = _k

CONTENT_SIZE, PAGE_SIZE = 105, 81


def content_features(text: str | None) -> np.ndarray:
    """How often each two kinds of bytes follow each other, and how much the words repeat."""
    raw = (text or "").encode("utf-8", "replace")
    found = np.zeros(CONTENT_SIZE, np.float32)
    if len(raw) > 1:
        kinds = _KIND[np.frombuffer(raw, np.uint8)]
        found[:100] = np.sqrt(np.bincount(kinds[:-1] * 10 + kinds[1:], minlength=100) / (len(raw) - 1))
    words = raw.split()
    if words:
        again = sum(map(eq, words, words[1:])) / len(words)
        found[100:104] = np.sqrt(again), again > 0.02, len(set(words)) / len(words), np.log(len(words)) / 10
    found[104] = not words
    return found


def page_features(source: str | None, lang: str | None, length: int | None) -> np.ndarray:
    """Source and language by hash, and the length's order of magnitude; each may be missing."""
    found = np.zeros(PAGE_SIZE, np.float32)
    found[0 if source is None else 1 + zlib.crc32(str(source).encode("utf-8", "replace")) % 47] = 1
    found[48 if lang is None else 49 + zlib.crc32(str(lang).encode("utf-8", "replace")) % 15] = 1
    found[64 if length is None else 65 + min(15, int(np.log2(1 + max(0, length))))] = 1
    return found


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def _fit(x: np.ndarray, y: np.ndarray, hold: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the offset."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1, dtype=np.float64)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * hold
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        p = _sigmoid(np.clip(x @ w, -30, 30))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views and of their combination; ``rate`` gives the chance that a document is good."""

    content: np.ndarray
    page: np.ndarray
    combine: np.ndarray

    def rate(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        both = np.stack([_logit(content, self.content), _logit(page, self.page)], 1)
        return _sigmoid(_logit(both, self.combine))


def cotrain(content: np.ndarray, page: np.ndarray, y: np.ndarray, rounds: int = ROUNDS,
            confident: float = CONFIDENT) -> QualityModel:
    """Train on rows whose ``y`` is 0 or 1; rows with NaN are unlabelled.

    A fifth of the labelled rows is kept from both views to calibrate and combine them.
    With labels of one class only, every document gets that class.
    """
    labelled = np.flatnonzero(~np.isnan(y))
    if len(np.unique(y[labelled])) < 2:
        sure = 30.0 if not len(labelled) or y[labelled[0]] == 1 else -30.0
        return QualityModel(np.zeros(content.shape[1] + 1), np.zeros(page.shape[1] + 1), np.array([0, 0, sure]))
    judge = labelled[::5]
    views = (content, page)
    taught = [y.copy(), y.copy()]
    for t in taught:
        t[judge] = np.nan
    pool = np.flatnonzero(np.isnan(y))
    for turn in range(rounds + 1):
        weights = [_fit(v[~np.isnan(t)], t[~np.isnan(t)]) for v, t in zip(views, taught)]
        if turn < rounds and len(pool):
            chances = [_sigmoid(_logit(v[pool], w)) for v, w in zip(views, weights)]
            for p, other in zip(chances, taught[::-1]):
                other[pool] = np.where(p >= confident, 1.0, np.where(p <= 1 - confident, 0.0, np.nan))
    both = np.stack([_logit(v[judge], w) for v, w in zip(views, weights)], 1)
    return QualityModel(*weights, _fit(both, y[judge], 1.0))


def _features(docs: DataFrame) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, source, lang, length, y = (c.to_pylist() for c in batch.columns)
            yield pa.record_batch([pa.array([content_features(t) for t in text], pa.list_(pa.float32())),
                                   pa.array([page_features(*p) for p in zip(source, lang, length)],
                                            pa.list_(pa.float32())), pa.array(y, pa.float64())],
                                  ["content", "page", "y"])

    return docs.mapInArrow(each, "content array<float>, page array<float>, y double")


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> QualityModel:
    """Co-train on up to ``most`` documents of each ``quality`` label and as many without one.

    Only these documents' features reach the driver.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")
    columns = ["text", "source", "lang", "n_chars", "y"]
    known = labelled_sample(docs, labels, "quality", most).select(*columns)
    free = (docs.select(F.col("doc_id").alias("_id"))
            .join(labels.select(F.col("doc_id").alias("_id")), "_id", "left_anti")
            .orderBy(F.xxhash64("_id"), "_id").limit(most))
    free = docs.join(F.broadcast(free), docs["doc_id"] == F.col("_id")).withColumn("y", F.lit(None)).select(*columns)
    rows = _features(known.withColumn("y", F.col("y").cast("double"))
                     .union(free.withColumn("y", F.col("y").cast("double")))).toPandas()
    if rows.empty:
        return cotrain(np.zeros((0, CONTENT_SIZE)), np.zeros((0, PAGE_SIZE)), np.zeros(0))
    content, page = np.stack(rows["content"]), np.stack(rows["page"])
    order = np.lexsort((content[:, 103], content[:, 0], content[:, 3]))  # the same folds however rows arrive
    return cotrain(content[order], page[order], rows["y"].to_numpy(float)[order])


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose chance to be good is under ``threshold``; all columns stay as they are."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _rate(model, *(batch.column(c) for c in ("text", "source", "lang", "n_chars")))
            yield batch.filter(pa.array(score >= threshold))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(each, docs.schema)


def _rate(model: QualityModel, text: pa.Array, source: pa.Array, lang: pa.Array, length: pa.Array) -> np.ndarray:
    content = np.array([content_features(t.as_py()) for t in text]).reshape(-1, CONTENT_SIZE)
    page = np.array([page_features(*p) for p in zip(source.to_pylist(), lang.to_pylist(), length.to_pylist())])
    return model.rate(content, page.reshape(-1, PAGE_SIZE))


def quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, keep) for every document: the chance that it is good, and whether that reaches ``threshold``.

    ``docs`` has doc_id, text, source, lang and n_chars, any of which may be NULL; a
    missing value is evidence like any other. Empty texts are judged by what labelled
    empty texts were. Repeated rows each get their row; other columns are ignored.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _rate(model, *batch.columns[1:])
            yield pa.record_batch([batch.column(0), pa.array(score), pa.array(score >= threshold)], ["doc_id", "score", "keep"])

    bound_batches(docs.sparkSession)
    given = docs.select("doc_id", "text", "source", "lang", "n_chars")
    return given.mapInArrow(each, f"doc_id {given.dtypes[0][1]}, score double, keep boolean")
