"""Finding words in Spark and Arrow, against Python's split on made-up texts."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from growthwatch.llm.text import count_words, distinct_words, words
from growthwatch.llm.token_files import WordEncoder

TEXTS = [None, "", " ", "\n", "a", "a b", "a\nb", "a\n\nb", " a", "a ", "a\tb c", "\va\fb\rc d", "é ü x", "a  b\nc"]


def test_word_counts(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    got = {r["i"]: r["n"] for r in rows.select("i", count_words(F.col("text")).alias("n")).collect()}
    assert got == {i: None if t is None else len(words(t)) for i, t in enumerate(TEXTS)}


def test_distinct_words_give_back_every_word():
    for texts in (TEXTS, [], [None], ["A Ä a", "", "É b\fB"]):
        size, place, told = distinct_words(pa.array(texts, pa.string()))
        assert size.tolist() == [len(words(t)) for t in texts]
        assert told[place].tolist() == [w for t in texts for w in words(t)]


def test_encoder_equals_tokenizer():
    # made-up texts with marks at the words' ends, special tokens and white space beyond ASCII
    texts = [*TEXTS, "It's. DON'T!' é... 3.5% ab³² naïve$$$ naïve", "x<|endoftext|> a.<|startoftext|>", "a\u3000b. c\x85d?!"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for _ in range(2):
            size, ids = encoder.encode(pa.array(texts, pa.string()))
            for text, found in zip(texts, np.split(ids, np.cumsum(size)[:-1])):
                assert found.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
