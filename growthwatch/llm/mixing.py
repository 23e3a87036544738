"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over a source come first; what is left
of the budget goes to the documents with the smallest exponential keys -ln(u) / quality
(Efraimidis and Spirakis), so better documents are likelier to be seen once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import dense_ids
from ..session import materialize, scalar
from .text import count_words

#: A source is seen at most so many times.
MOST_PASSES = 3
#: Keys of a source are summed in so many bins; only the bin where the budget ends is sorted.
BINS = 4096


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(count_words(F.col(text)), F.lit(0)).cast("long")


def prose_share(text: str) -> Column:
    """Quality between 0.01 and 1: the share of characters that are not symbols or digits."""
    content = F.coalesce(F.col(text), F.lit(""))
    plain = F.length(F.translate(content, "0123456789#$%&*+/<=>@[\\]^_{|}~", ""))
    return F.greatest(F.lit(0.01), (plain + 1) / (F.length(content) + 1))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in order of their code points and NULL last, the weights in turn."""
    numbered = dense_ids(sources, ["source"], "_rank", start=-1)
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    return numbered.select(*sources.columns, turn.alias("weight"))


def targets(sources: DataFrame, most: int = MOST_PASSES) -> DataFrame:
    """Share all words out by weight, no source getting over ``most`` times its size.

    ``sources`` has source_size and weight. What a full source can't take is shared among
    the others by weight until none is above its limit. Only sums over all sources reach
    the driver: one row per step, and each step fills at least one more source.
    """
    limit = F.lit(float(most)) * F.col("source_size")
    level, full = 0.0, -1
    while True:
        closed = F.col("weight") * level >= limit
        row = scalar(sources.agg(
            F.sum("source_size").alias("total"), F.coalesce(F.sum(F.when(closed, limit)), F.lit(0.0)).alias("taken"),
            F.sum(F.when(~closed, F.col("weight"))).alias("open"), F.count(F.when(closed, 1)).alias("full")))
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["total"] - row["taken"]) / row["open"]
    if not row["open"]:
        return sources.withColumn("target", limit)
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Exponential key with rate ``quality``, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality


def plan(docs: DataFrame, seed: int = 0, most: int = MOST_PASSES) -> DataFrame:
    """One row per source: source_size, weight, target, whole passes, and the largest key seen once more.

    ``docs`` has source, size and key. Sums per bin of keys find where a source's budget
    ends; only documents of that bin are sorted.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    found = targets(materialize(cycled_weights(sources)), most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = (found.withColumn("passes", passes.cast("int"))
             .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    binned = docs.withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS))
    sums = binned.groupBy("source", "bin").agg(F.sum("size").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("bin"))
    budget = found.select(F.col("source").alias("_source"), "rest")
    last = (sums.withColumn("upto", upto).join(budget, F.col("source").eqNullSafe(F.col("_source")))
            .where("upto > rest").groupBy("source")
            .agg(F.min(F.struct("bin", (F.col("upto") - F.col("n")).alias("before"), "rest")).alias("last"))
            .select(F.col("source").alias("_source"), "last.*"))
    edge = (binned.join(last.withColumnRenamed("bin", "_bin"),
                        F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
            .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))))
    cut = (edge.where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
           .groupBy("source").agg(F.max("key").alias("edge")))
    below = -F.log(1 - F.col("bin") / BINS)  # keys of earlier bins all lie under it
    cut = (last.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
           .select("_source", F.coalesce("edge", below).alias("cut")))
    return (found.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "weight", "target", "passes",
                    F.coalesce("cut", F.lit(float("inf"))).alias("cut")))


def _measured(docs: DataFrame, doc_id: str, text: str, source: str, quality: Column | None, seed: int) -> list[Column]:
    quality = prose_share(text) if quality is None else quality
    return [F.col(source).alias("source"), word_count(text).alias("size"),
            sampling_key(F.col(doc_id), quality, seed).alias("key")]


def _with_plan(rows: DataFrame, sizes: DataFrame, most: int) -> tuple[DataFrame, Column]:
    """``rows`` beside their source's plan, and how often each is seen."""
    found = materialize(plan(sizes, most=most)).withColumnRenamed("source", "_source")
    times = F.col("passes") + (F.col("key") <= F.col("cut")).cast("int")
    return rows.join(found, F.col("source").eqNullSafe(F.col("_source"))), F.least(times, F.lit(most))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                quality: Column | None = None, seed: int = 0, most: int = MOST_PASSES) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every document.

    taken is the number of words that the mix takes from the document, repeats counted.
    ``quality`` is a positive Column, by default ``prose_share``. NULL and blank texts have
    size 0 and nothing is taken from them; NULL is a source of its own. Rows that repeat a
    doc_id share its key and are taken together. Reruns give the same mix.
    """
    rows = materialize(docs.select(F.col(doc_id).alias("doc_id"),
                                   *_measured(docs, doc_id, text, source, quality, seed)))
    planned, times = _with_plan(rows, rows, most)
    return planned.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("size") * times).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    quality: Column | None = None, seed: int = 0, most: int = MOST_PASSES) -> DataFrame:
    """``docs`` as the mix takes them: each document as many times as it is seen, none without words."""
    measured = _measured(docs, doc_id, text, source, quality, seed)
    sizes = materialize(docs.select(*measured))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), *measured)
    planned, times = _with_plan(rows.where("size > 0"), sizes, most)
    return planned.select("doc", F.explode(F.array_repeat(F.lit(0), times)).alias("_copy")).select("doc.*")
