"""Score texts with a small causal self-attention model over subword ids.

Masked attention over the words before, each the sum of its subwords' embeddings, predicts the
class of the next word: frequent words have classes of their own, others share one with
words of like subwords, so that classes tell languages and kinds of text apart. A word's
share of its class comes from counts over the corpus. Long texts are scored in overlapping
windows: every word is scored once, with at least half a window of context. Numpy trains and
applies the model.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, scalar
from .text import bound_batches, distinct_words, gather, portions

#: Words in a window, and how many of them are scored in it; sizes of the layers.
WINDOW, STRIDE, WIDTH, HIDDEN = 32, 16, 16, 32
#: Classes of words, and how many of them are single frequent words.
CLASSES, SINGLE = 96, 64
#: Symbols: 0 is a word's edge, the last stands for all rarer subwords.
SYMBOLS = 1024
#: The most frequent words, whose counts every task holds; the counts of others are joined.
HEAD_WORDS = 100_000
#: Training deals all documents into so many rounds; after each, what the partitions learned is averaged.
ROUNDS = 4
#: Small corpora are read again until so many batches are learned from.
STEPS = 400
#: Windows in a batch.
BATCH = 128
#: A partition has about so many words to learn from, or more.
WORDS_PER_PARTITION = 1 << 20
#: A worker remembers the subwords of so many words.
REMEMBERED = 500_000
#: Words scored at once, few enough for the processor's cache; a multiple of STRIDE.
CHUNK = 2048
#: Words handed to the tokenizer in one piece.
JOINED = 64
#: Stands for the end of a text; no word is empty.
END = b""


class Subwords:
    """Subword ids of words, each word encoded once. Word number 0 is the end of a text."""

    def __init__(self, path: str, end_token: str = "<|endoftext|>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.opens = np.zeros(self.size, bool)
        self.opens[[i for t, i in self.tokenizer.get_vocab().items() if t[0] in "\u0120\u2581"]] = True
        end = self.tokenizer.token_to_id(end_token)
        self.number, self.names = {END: 0}, [END]
        self.ids = np.array([0 if end is None else end], np.int32)
        self.start, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)

    def add(self, new: list[bytes]) -> None:
        ids, count = self._encode(new)
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(count) - count))
        self.count = np.concatenate((self.count, count))
        self.ids = np.concatenate((self.ids, ids))
        self.number.update(zip(new, range(len(self.names), len(self.names) + len(new))))
        self.names += new

    def _encode(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The subword ids of all words and how many each has. Subwords with a leading space begin a word."""
        if not new:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        pieces = [new[i:i + JOINED] for i in range(0, len(new), JOINED)]
        told = self.tokenizer.encode_batch_fast([(b" " + b" ".join(p)).decode("utf-8", "replace") for p in pieces],
                                                add_special_tokens=False)
        found = []
        for piece, encoding in zip(pieces, told):
            ids = np.array(encoding.ids, np.int32)
            first = np.flatnonzero(self.opens[ids])
            if len(first) != len(piece) or first[0]:  # other spaces inside words
                one = [self.tokenizer.encode(f" {w.decode('utf-8', 'replace')}", add_special_tokens=False).ids for w in piece]
                ids, first = np.array(sum(one, []), np.int32), np.cumsum([0, *map(len, one[:-1])])
            found.append((ids, np.diff(first, append=len(ids))))
        return np.concatenate([i for i, _ in found]), np.concatenate([c for _, c in found])

    def forget(self, keep: int) -> None:
        """Drop all words but the first ``keep``."""
        for name in self.names[keep:]:
            del self.number[name]
        self.names = self.names[:keep]
        self.start, self.count = self.start[:keep], self.count[:keep]
        self.ids = self.ids[:int((self.start + self.count).max())]

    def numbers(self, given: list[bytes]) -> np.ndarray:
        get = self.number.get
        found = np.array([get(w, -1) for w in given], np.int64)
        missing = np.flatnonzero(found < 0).tolist()
        if missing:
            self.add(list({given[i] for i in missing}))
            found[missing] = [get(given[i]) for i in missing]
        return found

    def stream(self, numbers: np.ndarray) -> np.ndarray:
        """The subword ids of the numbered words, one after the other."""
        return gather(self.ids, self.start[numbers], self.count[numbers])


@dataclass
class Words:
    """Distinct words: the symbols of all, where each word's begin and how many it has, and its class."""

    symbols: np.ndarray
    start: np.ndarray
    count: np.ndarray
    group: np.ndarray


@dataclass
class AttentionModel:
    """Weights, and what tells a word's class.

    ``symbol`` has each subword's symbol. A word of one subword in ``single`` has that class;
    for others the sum of their symbols' ``traits`` decides, by the nearest of the ``centres``.
    ``mass`` is the share of each class in the corpus.
    """

    weights: dict[str, np.ndarray]
    symbol: np.ndarray
    single: np.ndarray
    traits: np.ndarray
    centres: np.ndarray
    mass: np.ndarray = field(default_factory=lambda: np.full(CLASSES, 1 / CLASSES))
    words: list[bytes] = field(default_factory=list)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def describe(self, subwords: Subwords, numbers: np.ndarray) -> Words:
        """The numbered words as the model sees them. Every word has a subword."""
        symbols, count = self.symbol[subwords.stream(numbers)], subwords.count[numbers]
        start = np.cumsum(count) - count
        if not len(start):
            return Words(symbols, start, count, start)
        group = SINGLE + np.argmax(np.add.reduceat(self.traits[symbols], start) @ self.centres.T, 1)
        alone = np.where(count == 1, self.single[symbols[start]], -1)
        return Words(symbols, start, count, np.where(alone >= 0, alone, group))

    def log_shifts(self, known: Words, words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Natural logarithm of how much likelier each word is after the words before it than anywhere.

        ``text`` numbers the texts, which all end with the end word.
        """
        if not len(words):
            return np.zeros(0)
        vectors = np.add.reduceat(self.weights["embed"][known.symbols], known.start)
        lead, blocks = WINDOW - STRIDE, -(-len(words) // STRIDE)
        given = np.zeros((lead + blocks * STRIDE, WIDTH), np.float32)
        given[lead + 1:lead + len(words)] = vectors[words[:-1]]
        given[:lead + 1] = vectors[words[np.flatnonzero(np.diff(text, append=text[-1] + 1))[0]]]  # a text starts after an end
        owner = np.full(len(given), -1, np.int64)
        owner[lead:lead + len(words)] = text
        owner[lead + len(words):] = -2
        group, mass, found = known.group[words], self.mass.astype(np.float32), np.empty(len(words))
        for a in range(0, len(words), CHUNK):
            wanted = group[a:a + CHUNK]
            shift = self._attend(given[a:a + CHUNK + lead], owner[a:a + CHUNK + lead])[:len(wanted)]
            found[a:a + CHUNK] = shift[np.arange(len(wanted)), wanted] - np.log(np.exp(shift) @ mass)
        return found

    def _attend(self, x: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The shift of every class after all but the first places, which are context. Texts don't see each other."""
        w, lead = self.weights, WINDOW - STRIDE

        def windows(a: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(a, WINDOW, axis=0)[::STRIDE])

        scores = np.matmul((x[lead:] @ w["query"]).reshape(-1, STRIDE, WIDTH), windows(x @ w["key"]))
        scores += _distance_bias(w["near"], STRIDE)
        mixed = np.flatnonzero(owner[:-lead:STRIDE][:len(scores)] != owner[WINDOW - 1::STRIDE])
        seen = windows(owner)[mixed]
        scores[mixed] = np.where(seen[:, None, :] == seen[:, lead:, None], scores[mixed], -1e4)
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        near = np.matmul(scores, windows(x @ w["value"]).transpose(0, 2, 1)) / (scores.sum(-1, keepdims=True) + 1e-30)
        return _bounded(np.tanh((x[lead:] + near.reshape(-1, WIDTH)) @ w["mix"] + w["mix0"]) @ w["out"] + w["out0"])


def _bounded(shift: np.ndarray) -> np.ndarray:
    return np.clip(shift, -30, 30, out=shift)


def _distance_bias(near: np.ndarray, rows: int) -> np.ndarray:
    """Learned bias by distance for the last ``rows`` places of a window; minus 10,000 for what comes later."""
    apart = np.arange(WINDOW - rows, WINDOW)[:, None] - np.arange(WINDOW)
    return np.where(apart >= 0, near[np.maximum(apart, 0)], np.float32(-1e4)).astype(np.float32)


def _gradients(w: dict[str, np.ndarray], mass: np.ndarray, known: Words, given: np.ndarray,
               wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean loss by every weight, over windows of words and the classes of those after them."""
    count = known.count[given.ravel()]
    symbols, first = gather(known.symbols, known.start[given.ravel()], count), np.cumsum(count) - count
    x = np.add.reduceat(w["embed"][symbols], first).reshape(*given.shape, WIDTH)
    q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
    a = q @ k.transpose(0, 2, 1) + _distance_bias(w["near"], WINDOW)
    np.exp(np.minimum(a, 60, out=a), out=a)
    a /= a.sum(-1, keepdims=True) + 1e-30
    h = x + a @ v
    z = np.tanh(h @ w["mix"] + w["mix0"])
    d = np.exp(_bounded(z.reshape(-1, HIDDEN) @ w["out"] + w["out0"])) * mass
    d /= d.sum(1, keepdims=True) * np.float32(wanted.size)
    d[np.arange(wanted.size), wanted.ravel()] -= np.float32(1 / wanted.size)
    g = {"out": z.reshape(-1, HIDDEN).T @ d, "out0": d.sum(0)}
    dz = (d @ w["out"].T).reshape(z.shape) * (1 - z * z)
    g |= {"mix": h.reshape(-1, WIDTH).T @ dz.reshape(-1, HIDDEN), "mix0": dz.sum((0, 1))}
    dh = dz @ w["mix"].T
    da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
    ds = a * (da - (da * a).sum(-1, keepdims=True))
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    apart = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
    g["near"] = np.bincount(apart[apart >= 0], ds.sum(0)[apart >= 0], WINDOW).astype(np.float32)
    flat, dx = x.reshape(-1, WIDTH), dh.reshape(-1, WIDTH).copy()
    for name, grad in (("query", dq), ("key", dk), ("value", dv)):
        g[name] = flat.T @ grad.reshape(-1, WIDTH)
        dx += grad.reshape(-1, WIDTH) @ w[name].T
    owner = np.repeat(np.arange(len(count)), count)
    g["embed"] = np.stack([np.bincount(symbols, c[owner], SYMBOLS) for c in np.ascontiguousarray(dx.T)], 1).astype(np.float32)
    return g


def _traits(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Traits of symbols, alike for those that stand in words together, and centres of groups of them.

    ``steps`` counts how often each symbol follows each other one.
    """
    near = steps + steps.T
    near[0], near[:, 0] = 0, 0
    often = near.sum(1) + 1
    near = near / np.sqrt(often[:, None] * often)
    traits = np.linalg.eigh(near)[1][:, -WIDTH:] / np.sqrt(often)[:, None]
    traits /= np.linalg.norm(traits, axis=1, keepdims=True) + 1e-12
    centres = traits[np.argsort(-often, kind="stable")[:CLASSES - SINGLE]]
    for _ in range(20):
        member = np.eye(CLASSES - SINGLE)[np.argmax(traits @ centres.T, 1)]
        centres = member.T @ (traits * often[:, None])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    return traits.astype(np.float32), centres.astype(np.float32)


def untrained(counts: DataFrame, tokenizer: str, end_token: str = "<|endoftext|>", head_words: int = HEAD_WORDS,
              seed: int = 0) -> AttentionModel:
    """A model that knows the classes of words and their shares, by the words of ``counts``, but nothing of context."""
    head = frequent_words(counts, head_words)
    pairs = materialize(subword_pairs(counts, tokenizer, end_token))
    seen = np.full(Subwords(tokenizer, end_token).size, 0.5)
    for r in subword_counts(pairs).collect():
        seen[r["id"]] += r["n"]
    symbol = np.full(len(seen), SYMBOLS - 1, np.int64)
    symbol[np.argsort(-seen, kind="stable")[:SYMBOLS - 2]] = np.arange(1, min(len(seen), SYMBOLS - 2) + 1)
    steps = _steps(pairs, symbol)
    alone = np.where(steps[0] > 0, steps[0] * steps[:, 0] / (steps.sum(1) + 1), 0)  # about how often it is a word
    alone[-1] = 0
    single = np.full(SYMBOLS, -1)
    single[np.argsort(-alone, kind="stable")[:SINGLE]] = np.arange(SINGLE)
    traits, centres = _traits(steps)
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5 if len(shape) > 1 else 0, shape).astype(np.float32)

    w = {"embed": rng.normal(0, 0.3, (SYMBOLS, WIDTH)).astype(np.float32), "query": draw(WIDTH, WIDTH),
         "key": draw(WIDTH, WIDTH), "value": draw(WIDTH, WIDTH), "near": draw(WINDOW), "mix": draw(WIDTH, HIDDEN),
         "mix0": draw(HIDDEN), "out": np.zeros((HIDDEN, CLASSES), np.float32), "out0": draw(CLASSES)}
    model = AttentionModel(w, symbol, single, traits, centres, words=list(head), counts=np.array(list(head.values()), np.int64))
    model.mass = class_shares(model, counts, tokenizer, end_token)
    return model


def _steps(pairs: DataFrame, symbol: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one. Spark sums the pairs, so the driver gets one row a cell at most."""
    place = np.append(symbol, 0)  # -1 is a word's edge

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, n = (c.to_numpy() for c in batch.columns)
            yield pa.record_batch([pa.array(place[before] * SYMBOLS + place[after]), pa.array(n)], ["cell", "n"])

    told = (pairs.select("before", "id", "n").mapInArrow(translate, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(SYMBOLS * SYMBOLS)
    table[told["cell"].to_numpy()] = told["n"].to_numpy()
    return table.reshape(SYMBOLS, SYMBOLS)


def learn(model: AttentionModel, known: Words, words: np.ndarray, turn: int = 0, rounds: int = 1,
          passes: int = 1) -> dict[str, np.ndarray]:
    """Weights after learning from every window of ``words``, ``passes`` times, in round ``turn`` of ``rounds``."""
    rng = np.random.default_rng(turn)
    w = {k: v.copy() for k, v in model.weights.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    starts, mass = np.arange(0, len(words), WINDOW), model.mass.astype(np.float32)
    order = np.concatenate([rng.permutation(starts) for _ in range(passes)])
    batches = np.array_split(order, -(-len(order) // BATCH))
    for step, part in enumerate(batches, 1):
        at = part[:, None] + np.arange(WINDOW)  # the last window goes on at the start
        grads = _gradients(w, mass, known, words[at % len(words)], known.group[words[(at + 1) % len(words)]])
        done = (turn + step / (len(batches) + 1)) / rounds
        rate = 0.01 * min(1, step / 20) * (1 - done) ** 0.5
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def _add(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    return b if a is None else a if b is None else a + b


def train(model: AttentionModel, texts: DataFrame, tokenizer: str, end_token: str, words_given: float,
          steps: int = STEPS, rounds: int = ROUNDS) -> int:
    """Train the model's weights on all ``texts`` (one column) and return how many windows it learned from.

    Each round takes its share of the documents. Every partition learns from its own
    windows, starting from the same weights, and a tree of sums averages the results by
    windows. The driver gets only arrays of the weights' size.
    """
    passes, windows = min(steps, max(1, round(steps * BATCH * WINDOW / max(1.0, words_given)))), 0
    parts = max(1, int(words_given / rounds / WORDS_PER_PARTITION))
    text = F.col(texts.columns[0])
    for turn in range(rounds):
        def each(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            subwords, sums = _remembered(tokenizer, end_token, model.words), None
            held: list[np.ndarray] = []

            def told() -> np.ndarray:
                distinct, words = np.unique(np.concatenate(held), return_inverse=True)
                held.clear()
                w, n = learn(model, model.describe(subwords, distinct), words, turn, rounds, passes), -(-len(words) // WINDOW)
                return np.concatenate([[n], *(w[k].ravel() * float(n) for k in model.weights)])

            for batch in batches:
                for rows in portions(batch, 0):
                    size, place, distinct = distinct_words(rows.column(0))
                    held.append(np.insert(subwords.numbers(distinct.tolist())[place], np.cumsum(size), 0))
                    if len(subwords.names) > REMEMBERED:
                        sums = _add(sums, told())
                        subwords.forget(len(model.words))
            if held:
                sums = _add(sums, told())
            if sums is not None:
                yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        share = texts.where(F.pmod(F.xxhash64(text), F.lit(rounds)) == turn).coalesce(parts)
        sums = (share.mapInArrow(each, "sums binary").rdd.map(lambda r: np.frombuffer(r[0], np.float64))
                .treeAggregate(None, _add, _add))
        if sums is None:
            continue
        windows, at = windows + int(sums[0]), 1
        for k, old in model.weights.items():
            model.weights[k] = (sums[at:at + old.size] / sums[0]).reshape(old.shape).astype(np.float32)
            at += old.size
    return windows


def class_shares(model: AttentionModel, counts: DataFrame, tokenizer: str, end_token: str) -> np.ndarray:
    """The share of each class of words, by all words of ``counts``, one added to each count; one more is for unknown words."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, seen = _remembered(tokenizer, end_token, model.words), np.zeros(CLASSES)
        for batch in batches:
            group = model.describe(subwords, subwords.numbers(batch.column(0).to_pylist())).group
            seen += np.bincount(group, batch.column(1).to_numpy() + 1, CLASSES)
            if len(subwords.names) > REMEMBERED:
                subwords.forget(len(model.words))
        yield pa.record_batch([pa.array(np.arange(CLASSES)), pa.array(seen)], ["class", "n"])

    mass = np.full(CLASSES, 1 / CLASSES)
    for r in counts.select("word", "n").mapInArrow(each, "class long, n double").groupBy("class").agg(F.sum("n").alias("n")).collect():
        mass[r["class"]] += r["n"]
    return mass / mass.sum()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven, by the checksum of its id. A NULL id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts, A-Z lower-cased; the end of each text counts as the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def told() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                   ["word", "n"])

        for batch in batches:
            _, place, distinct = distinct_words(batch.column(0))
            n = np.bincount(place, minlength=len(distinct)).tolist()
            found.update(dict(zip(distinct.tolist(), n)))
            found[END] += batch.num_rows
            if len(found) > REMEMBERED:
                yield told()
                found.clear()
        yield told()

    bound_batches(docs.sparkSession)
    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


_SUBWORDS: dict[tuple[str, str], Subwords] = {}


def _remembered(tokenizer: str, end_token: str, head: list[bytes]) -> Subwords:
    """This worker's subwords, kept from one task to the next. ``head`` starts with END and comes first in them."""
    found = _SUBWORDS.get((tokenizer, end_token))
    if found is None or found.names[:len(head)] != head:
        found = Subwords(tokenizer, end_token)
        found.add(head[1:])
        _SUBWORDS.clear()
        _SUBWORDS[tokenizer, end_token] = found
    return found


def subword_pairs(counts: DataFrame, tokenizer: str, end_token: str = "<|endoftext|>") -> DataFrame:
    """(before, id, n): how often one subword follows another inside the words of ``counts``; -1 is a word's edge."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _remembered(tokenizer, end_token, [END])
        for batch in batches:
            numbers = subwords.numbers(batch.column(0).to_pylist())
            size = subwords.count[numbers] + 1
            after = np.insert(subwords.stream(numbers).astype(np.int64), np.cumsum(size - 1), -1)
            pair, place = np.unique((np.roll(after, 1) + 1 << 32) + after + 1, return_inverse=True)
            n = np.bincount(place, np.repeat(batch.column(1).to_numpy(), size)).astype(np.int64)
            yield pa.record_batch([pa.array((pair >> 32) - 1), pa.array((pair & 0xFFFFFFFF) - 1), pa.array(n)], ["before", "id", "n"])
            if len(subwords.names) > REMEMBERED:
                subwords.forget(1)

    return (counts.select("word", "n").mapInArrow(count, "before long, id long, n long")
            .groupBy("before", "id").agg(F.sum("n").alias("n")))


def subword_counts(pairs: DataFrame) -> DataFrame:
    """(id, n) from ``subword_pairs``; as many rows as the tokenizer has subwords at most."""
    return pairs.where("id >= 0").groupBy("id").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """END and up to ``most`` of the most frequent words with their counts.

    Words are cut off by steps of their frequency: the steps' sizes, at most a thousand
    rows, show which steps fit.
    """
    step = F.floor(F.log2("n") * 16)
    sizes = sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True)
    fits = [r["step"] for r, upto in zip(sizes, np.cumsum([r["n"] for r in sizes])) if upto <= most]
    rows = counts.where((step >= fits[-1]) | (F.col("word") == F.lit(END))).collect() if fits else []
    rows.sort(key=lambda r: (-r["n"], r["word"]))
    return {END: 0} | {bytes(r["word"]): r["n"] for r in rows}


def _score(model: AttentionModel, tokenizer: str, end_token: str, total: int, distinct: int):
    norm = total + distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, counts = len(model.words), dict(zip(model.words, model.counts.tolist()))
        subwords = _remembered(tokenizer, end_token, model.words)
        seen = np.array([counts.get(w, 0) for w in subwords.names], np.int64)
        for batch in batches:
            for rows in portions(batch, 2):
                size, place, distinct = distinct_words(rows.column(2))
                distinct = np.append(0, subwords.numbers(distinct.tolist()))
                words = np.insert(place + 1, np.cumsum(size), 0)  # each text's end
                numbers, size = distinct[words], size + 1
                first = np.cumsum(size) - size
                common = numbers < head
                known = np.where(common, seen[np.where(common, numbers, 0)], 0)
                plain = np.log((known + 1) / norm)
                shift = model.log_shifts(model.describe(subwords, distinct), words, np.repeat(np.arange(len(size)), size))
                rare = np.flatnonzero(~common)
                rest = pa.array([subwords.names[i] for i in numbers[rare].tolist()], pa.binary())  # these wait for their counts
                offsets = np.searchsorted(rare, np.append(first, first[-1] + size[-1]))
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array(size), pa.array(np.add.reduceat(common & (known > 0), first,
                                                                                              dtype=np.int64)),
                     pa.array(np.add.reduceat(np.where(common, plain, 0.0), first) / np.log(10)),
                     pa.array(np.add.reduceat(shift, first) / np.log(10)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rest)],
                    ["row", "doc_id", "n_tokens", "known", "base", "shift", "rare"])
                if len(subwords.names) > REMEMBERED:
                    subwords.forget(head)
    return score


def score_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                end_token: str = "<|endoftext|>", head_words: int = HEAD_WORDS,
                steps: int = STEPS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are the text's words and its end. base_score is the text's log10 probability by
    word counts with one added to each; score is the attention model's. Both learn from
    all documents that ``held_out`` leaves, and from no others. ``tokenizer`` is a file of the tokenizers library that
    keeps a leading space, readable by every executor. NULL and empty texts are an end
    alone. Repeated rows each get their row and count as often in training; without any
    training text every token is unknown. Other columns are ignored.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    learned = given.where(~held_out(F.col("doc_id")))
    counts = materialize(word_counts(learned))
    sums = scalar(counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct")))
    total, distinct = sums["total"], sums["distinct"]
    model = untrained(counts, tokenizer, end_token, head_words)
    bound_batches(docs.sparkSession)
    train(model, learned.select("text"), tokenizer, end_token, total, steps)
    scored = materialize(given.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                         .mapInArrow(_score(model, tokenizer, end_token, total, distinct),
                                     f"row long, doc_id {given.dtypes[0][1]}, n_tokens long, known long, base double, "
                                     "shift double, rare array<binary>"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    plain = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1))
    rare = rare.groupBy("row").agg(F.sum(F.log10(plain)).alias("rare_base"), F.count("n").alias("rare_known"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
                    (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    base.alias("base_score"), (base + F.col("shift")).alias("score")))
