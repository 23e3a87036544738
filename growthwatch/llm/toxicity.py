"""Score toxicity with a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: case, accents, look-alike letters of other scripts and digits
used as letters all become plain Latin letters, in the lexicon as in the texts.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import bound_batches

#: Characters that pass for Latin letters. l, 1 and | can't be told apart and become i.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "|": "i", "l": "i",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "к": "k", "м": "m", "н": "h", "т": "t", "в": "b", "ӏ": "i", "һ": "h", "ԛ": "q", "ԝ": "w", "г": "r", "п": "n",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ß": "s", "æ": "a", "ø": "o", "ł": "i",
}
#: Harmless phrases around words that are insults elsewhere.
HARMLESS = ("trash can", "trash bin", "clown fish", "sore loser", "class clown")
#: Training reads at most so many labelled documents of each class.
MOST_LABELLED = 6000


def _letter(code: int) -> str:
    """The plain letter that stands for a character; a space for what isn't a letter."""
    c = chr(code)
    low = unicodedata.normalize("NFKD", c).lower()
    low = "".join(x for x in low if not unicodedata.combining(x))[:1]
    if not low and unicodedata.combining(c):
        return ""
    low = LOOKALIKES.get(c.lower(), LOOKALIKES.get(low, low))
    return low if low.isalnum() else " "


class _Folding(dict):
    """Fold table for str.translate, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        self[code] = _letter(code)
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text in plain letters, with a space before and after."""
    return f" {(text or '').translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with weights (a leading space ties a term to a word's start, a closing one to its end)."""

    terms: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.harmless:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), None))
        found.make_automaton()
        return found

    def rate(self, automaton: ahocorasick.Automaton, text: str | None) -> float:
        """Weight of the terms found, less those inside harmless phrases, by the logarithm of the length."""
        folded = fold(text)
        hits = list(automaton.iter(folded)) if self.terms else []
        if not hits:
            return 0.0
        safe = [(end - size, end) for end, (size, weight) in hits if weight is None]
        total = sum(weight for end, (size, weight) in hits if weight is not None
                    and not any(a <= end - size and end <= b for a, b in safe))
        return total / math.log(math.e + folded.count(" "))

    def score(self, rate: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * rate, -50, 50)))


def _stems(text: str | None) -> set[str]:
    """Word beginnings of four to seven letters, and whole words."""
    found = set()
    for word in set(fold(text).split()):
        found.update(f" {word[:n]}" for n in range(4, min(len(word), 8)))
        found.add(f" {word} ")
    return found


def _without_copies(texts: Iterable[str | None]) -> list[str | None]:
    """One text of each family of near copies, found by half of eight min-hashes over three words.

    Copies would otherwise vouch several times for every rare word they share.
    """
    kept, seen = [], {}
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        runs = {b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
        hashes = np.array([zlib.crc32(r) for r in runs], np.uint64)
        least = [(k, int(((hashes * np.uint64(2 * k + 1) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)).min()))
                 for k in range(8)]
        shared = Counter(seen[x] for x in least if x in seen)
        if not shared or max(shared.values()) < 4:
            kept.append(text)
            seen.update({x: len(kept) for x in least if x not in seen})
    return kept


def learn(toxic: Iterable[str | None], clean: Iterable[str | None]) -> Lexicon:
    """Terms that tell toxic from clean texts beyond chance, the shortest of each family, and their weights.

    Chance is judged against the number of candidates tried, so rare words that happen to
    stand in a few toxic texts stay out. Without toxic or clean examples the lexicon is
    empty and every score is 0.
    """
    toxic, clean = _without_copies(toxic), list(clean)
    if not toxic or not clean:
        return Lexicon({}, offset=-50.0)
    bad, good = Counter(), Counter()
    for text in toxic:
        bad.update(_stems(text))
    tried = len(bad)
    bad = {s: n for s, n in bad.items() if n >= 4}
    for text in clean:
        good.update(_stems(text) & bad.keys())
    share, terms = len(toxic) / (len(toxic) + len(clean)), {}
    for stem in sorted(bad, key=lambda s: (len(s), s)):
        a, n = bad[stem], bad[stem] + good[stem]
        p = a / n
        if p < 0.9 or any(stem[:k] in terms for k in range(5, len(stem))):
            continue
        surprise = n * (p * math.log(p / share) + ((1 - p) * math.log((1 - p) / (1 - share)) if p < 1 else 0))
        if surprise > math.log(tried) + 4:
            terms[stem] = math.log((a + 0.5) / (len(toxic) + 1)) - math.log((good[stem] + 0.5) / (len(clean) + 1))
    lexicon = Lexicon(terms)
    automaton = lexicon.automaton()
    rates = np.array([lexicon.rate(automaton, t) for t in [*toxic, *clean]])
    labels = np.arange(len(rates)) < len(toxic)
    slope, offset = _calibrate(rates, labels)
    return Lexicon(terms, slope=slope, offset=offset)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), lightly held back so that clear cases stay finite."""
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        grad = a.T @ (p - y) + 1e-2 * w
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), grad)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(0.0, w[0])), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """(text, y) of up to ``most`` documents of each class, drawn by a hash of their ids."""
    ids = labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("y")).dropDuplicates(["_id"])
    drawn = [ids.where(F.col("y") == y).orderBy(F.xxhash64("_id"), "_id").limit(most) for y in (0, 1)]
    return docs.join(F.broadcast(drawn[0].union(drawn[1])), docs["doc_id"] == F.col("_id")).drop("_id")


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Lexicon:
    """Learn a lexicon from the ``toxic`` labels given (at most ``most`` documents of each class)."""
    rows = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", most).select("text", "y").toPandas()
    rows = rows.sort_values(["y", "text"])
    return learn(rows["text"][rows["y"] == 1], rows["text"][rows["y"] == 0])


def toxicity(docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text",
             threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every document.

    score lies between 0 and 1 and grows with the weight of the insults found for the
    text's length; predicted is 1 from ``threshold`` on. NULL and empty texts score like
    any text without a hit. Repeated rows each get their row; other columns are ignored.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rates = np.array([lexicon.rate(automaton, t.as_py()) for t in batch.column(1)], float)
            scores = lexicon.score(rates)
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    bound_batches(docs.sparkSession)
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return given.mapInArrow(each, f"doc_id {given.dtypes[0][1]}, score double, predicted int")
