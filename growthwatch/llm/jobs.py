"""One job per operator over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import (attention_lm, collocations, decontaminate, line_dedup, manifest, mixing, neighbours, phrase_fingerprints, quality,
               sharding, simhash, token_files, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_distance=4)


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 40 shards of equal row counts."""
    return sharding.shard_assignments(_table(spark, folder, "documents"), shards=40)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in a ten-word window of a benchmark item, and a digest of those items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.sort_array("items")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back, and return each document's place and checksum."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, path)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the attention model and under plain word counts."""
    return attention_lm.score_texts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, by checksum of their ids, is kept from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")

    def held_out(name: str):
        return F.coalesce(F.crc32(F.col(name).cast("string")) % 3 == 1, F.lit(False))

    lexicon = toxicity.fit(docs, labels.where(~held_out("doc_id")))
    found = toxicity.toxicity(docs, lexicon)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words or more that earlier documents have."""
    return line_dedup.without_repeated_passages(_table(spark, folder, "documents"), min_words=50)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by two co-trained classifiers."""
    docs = _table(spark, folder, "documents")
    return quality.quality(docs, quality.fit(docs, _table(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, sources weighted 1, 2, 3 in turn."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest's root, after altering n_chars of one in seven to show that it is noticed."""
    path = work_dir(spark, "manifest")
    doc = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = [*doc[:3], doc[3].cast("long") + 1, doc[4]]
    leaves = _table(spark, folder, "documents").select(
        "doc_id", "lang", manifest.row_digest(*doc).alias("digest"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, manifest.row_digest(*altered)).alias("claimed"))
    manifest.write_manifest(leaves, path, leaf="digest", group="lang", key="doc_id")
    found = manifest.proofs(spark, path)
    folded = manifest.fold(F.coalesce("row.claimed", "leaf"), F.col("proof"))
    return (found.select("row.doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def phrase_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and tell how like both and the next document are."""
    found = phrase_fingerprints.compare_with_next(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_chars", "edited_sha256",
                        *(F.lower(F.hex(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")), "near_edited", "near_next")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words of each language, from those that occur a hundred times."""
    return collocations.collocations(_table(spark, folder, "documents"), min_count=100, longest=5, top=2000)
