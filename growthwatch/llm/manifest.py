"""Merkle manifest of a dataset: one root digest vouches for all rows, a short proof for each.

Rows are leaves, ordered by key within their group. Runs of ``fanout`` digests become the
digest of their concatenation until one is left, the group's subroot; the subroots, ordered
by group, become the root in the same way.

The manifest stores which children each digest stands for. The records of ten binary levels
below one digest lie together as a page, so a request for a leaf, which descends from the root by the
digits of the leaf's place, reads a page every ten levels. It collects the children it passes
by; the path reversed is the leaf's proof. Requests travel together until their ways part, so
no task receives more than the leaves of one page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keys import dense_ids
from ..session import materialize, scalar
from .text import bound_batches

#: A page spans about so many leaves.
PAGE = 1024
_NODES = "tree long, place long, size long, digest string"
_PAGES = f"{_NODES}, height int, parents array<string>, children array<array<string>>"
_STEPS = "array<struct<before string, after string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each told as its length in bytes, a colon and its text; NULL as a dash."""
    texts = [c.cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.after)), ""), 256)


def _levels(nodes: int, fanout: int) -> int:
    """How many levels of runs it takes to get from so many digests to one."""
    levels, reach = 0, 1
    while reach < nodes:
        levels, reach = levels + 1, reach * fanout
    return levels


def build_page(nodes: list[str], height: int, fanout: int) -> tuple[str, dict[str, list[str]]]:
    """The digest that stands for all ``nodes``, and the children of each digest made on the way."""
    records = {}
    for _ in range(height):
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(nodes, runs))
    return nodes[0], records


def _build_pages(batches: Iterator[pa.RecordBatch], fanout: int, span: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            height = _levels(min(row["size"], span), fanout)
            digest, records = build_page(row["nodes"], height, fanout)
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([row["tree"]], pa.int64()), "place": pa.array([row["page"]], pa.int64()),
                "size": pa.array([-(-row["size"] // span)], pa.int64()), "digest": [digest],
                "height": pa.array([height], pa.int32()),
                "parents": [list(records)], "children": [list(records.values())]})


def _grow(nodes: DataFrame, fanout: int, span: int) -> tuple[DataFrame, DataFrame]:
    """The pages of all trees over ``nodes``, and each tree's root with the number of pages above a leaf."""
    pages, roots, hops = [], [], 0
    while nodes.take(1):
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(hops).alias("hops")))
        runs = (nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {span}").alias("page"))
                .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("nodes")))
        pages.append(materialize(runs.mapInArrow(lambda b: _build_pages(b, fanout, span), _PAGES)))
        nodes, hops = pages[-1].select("tree", "place", "size", "digest"), hops + 1
    spark = nodes.sparkSession
    all_pages, all_roots = spark.createDataFrame([], _PAGES), spark.createDataFrame([], "tree long, digest string, hops int")
    for page, root in zip(pages, roots):
        all_pages, all_roots = all_pages.union(page), all_roots.union(root)
    return all_pages.select("digest", "height", "parents", "children"), all_roots


def write_manifest(rows: DataFrame, path: str, leaf: str, group: str, key: str, fanout: int = 2) -> None:
    """Write the manifest of ``rows`` to the new folder ``path``.

    ``leaf`` names the column with each row's digest, ``group`` and ``key`` those that order
    the leaves: the group's NULL first, the key's NULL last, rows with equal keys by digest. All columns are
    kept beside the leaves, whatever their names, but only ``leaf`` is vouched for. The
    manifest of an empty table has no root. Equal pages are stored once.
    """
    span = fanout ** max(1, _levels(PAGE + 1, fanout) - 1)
    bound_batches(rows.sparkSession)
    told = materialize(rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"),
                                   F.col(f"`{leaf}`").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")))
    told = dense_ids(told, [F.col("group").isNotNull(), "group", "key", "digest"], "id")
    groups = told.groupBy("group").agg(F.min("id").alias("first"), F.count("id").alias("size"))
    groups = materialize(dense_ids(groups, ["first"], "tree"))
    leaves = (told.join(groups, told["group"].eqNullSafe(groups["group"]))
              .select("tree", (F.col("id") - F.col("first")).alias("place"), "size", "digest", "row"))
    leaves.write.parquet(f"{path}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{path}/leaves")
    pages, subroots = _grow(leaves.drop("row"), fanout, span)
    subroots = materialize(subroots)
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                           F.lit(subroots.count()).cast("long").alias("size"), "digest")
    top_pages, root = _grow(tops, fanout, span)
    pages.union(top_pages).dropDuplicates(["digest"]).write.parquet(f"{path}/pages")
    subroots.union(root).select("*", F.lit(fanout).alias("fanout"), F.lit(span).alias("span")).write.parquet(f"{path}/roots")


def _steps_below(batches: Iterator[pa.RecordBatch], fanout: int) -> Iterator[pa.RecordBatch]:
    """Follow every request of a page down to its node; one row per request with the path so far."""
    for batch in batches:
        asked = batch.column("asked")
        for i in range(batch.num_rows):
            page = batch.slice(i, 1).drop_columns(["asked"]).to_pylist()[0]
            requests, records = asked.slice(i, 1).flatten(), dict(zip(page["parents"], page["children"]))
            above = [s["before"] for s in page["path"]], [s["after"] for s in page["path"]]
            before, after, ends, found = [], [], [0], []
            for digit in requests.field("digit").to_pylist():
                before += above[0]
                after += above[1]
                node = page["digest"]
                for level in reversed(range(page["height"])):
                    run, at = records[node], digit // fanout ** level % fanout
                    before.append("".join(run[:at]))
                    after.append("".join(run[at + 1:]))
                    node = run[at]
                found.append(node)
                ends.append(len(before))
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            yield pa.RecordBatch.from_arrays([requests, pa.array(found, pa.string()), pa.ListArray.from_arrays(ends, steps)],
                                             ["asked", "digest", "path"])


def _descend(starts: DataFrame, pages: DataFrame, asked: DataFrame, fanout: int, span: int) -> DataFrame:
    """Follow requests (tree, place, row) from their trees' roots; adds the path to each, from the root down."""
    bare = starts.where("hops = 0").select("tree", "path")
    found = asked.join(bare, "tree").select("row", "path")
    at, top = None, scalar(starts.agg(F.max("hops")))[0] or 0
    for hop in range(top, 0, -1):
        begun = starts.where(F.col("hops") == hop).select("tree", F.lit(0).cast("long").alias("page"), "digest", "path")
        at = begun if at is None else at.union(begun)
        place = F.expr(f"place div {span ** (hop - 1)}").alias("place")
        wanted = asked.select("tree", place, "row") if hop == 1 else asked.select("tree", place).distinct()
        request = F.struct((F.col("place") % span).alias("digit"), *wanted.columns)
        wanted = wanted.groupBy("tree", F.expr(f"place div {span}").alias("page")).agg(F.collect_list(request).alias("asked"))
        kind = wanted.schema["asked"].dataType.elementType
        schema = T.StructType().add("asked", kind).add("digest", "string").add("path", T.DataType.fromDDL(_STEPS))
        below = (at.join(wanted, ["tree", "page"]).join(pages, "digest")
                 .select("asked", "digest", "height", "parents", "children", "path")
                 .mapInArrow(lambda b: _steps_below(b, fanout), schema))
        at = below.select("asked.tree", F.col("asked.place").alias("page"), "digest", "path")
    return found if at is None else found.union(below.select("asked.row", "path"))


def proofs(spark: SparkSession, path: str, leaves: DataFrame | None = None) -> DataFrame:
    """Proofs of the manifest's leaves, or of the given rows of its ``leaves`` table (none twice).

    Returns (row, leaf, subroot, root, proof). ``proof`` lists for every level, from the leaf's
    up, the joined digests before and after the one that leads to the leaf.
    """
    bound_batches(spark)
    leaves = spark.read.parquet(f"{path}/leaves") if leaves is None else leaves
    pages, roots = spark.read.parquet(f"{path}/pages"), spark.read.parquet(f"{path}/roots")
    root = roots.where("tree = 0").first()
    if root is None:
        root = {"digest": None, "fanout": 2, "span": 2}
    fanout, span = root["fanout"], root["span"]
    subroots = roots.where("tree > 0")
    start = roots.where("tree = 0").select("tree", "digest", "hops", F.array().cast(_STEPS).alias("path"))
    tops = _descend(start, pages, subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                                  F.struct("tree", "digest", "hops").alias("row")), fanout, span)
    tops = materialize(tops.select("row.*", "path"))
    asked = leaves.join(materialize(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    asked = asked.select("tree", "place", F.struct("row", F.col("digest").alias("leaf"), "subroot").alias("row"))
    found = _descend(tops, pages, asked, fanout, span)
    return found.select("row.*", F.lit(root["digest"]).alias("root"), F.reverse("path").alias("proof"))
