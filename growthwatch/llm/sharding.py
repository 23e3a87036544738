"""Spread documents over shards with a consistent-hash ring and bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a document belongs to the
shard of the first point clockwise of its hash. A shard takes documents until it is
full; the others go on clockwise to the next shard with room. Counts end at most one
apart, and only what overflowed leaves its home shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Places on the ring, or more where the shards need them. The corpus' size doesn't matter.
PLACES = 1 << 16
#: A table of more places than this isn't sent to every executor.
SMALL_RING = 1 << 20
#: Bytes that a stored document takes beside its text.
OVERHEAD = 16


def places(shards: int, virtual_nodes: int = 128) -> int:
    """How many places the ring has: at least two for each point on it."""
    return max(PLACES, 1 << (2 * shards * virtual_nodes - 1).bit_length())


def _points(spark: SparkSession, nodes: int, on_ring: int) -> DataFrame:
    return spark.range(nodes).select("id", F.pmod(F.xxhash64("id"), F.lit(on_ring)).alias("point"))


def turns(spark: SparkSession, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """(home, turn): every shard with its rank clockwise by its first point."""
    first = _points(spark, shards, places(shards, virtual_nodes))
    return first.select(F.col("id").cast("int").alias("home"),
                        (F.row_number().over(Window.orderBy("point", "id")) - 1).alias("turn"))


def ring(spark: SparkSession, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """(place, home): the shard that owns each place, that of the next point clockwise."""
    size = places(shards, virtual_nodes)
    points = (_points(spark, shards * virtual_nodes, size)
              .groupBy("point").agg(F.min(F.col("id") % shards).cast("int").alias("home")))
    before = F.lag("point").over(Window.orderBy("point"))
    last = F.max("point").over(Window.partitionBy())
    arcs = points.select("home", F.when(before.isNull(), F.sequence(last + 1 - size, "point"))
                         .otherwise(F.sequence(before + 1, F.col("point"))).alias("arc"))
    return (arcs.select("home", F.explode("arc").alias("place"))
            .select(F.pmod("place", F.lit(size)).alias("place"), "home"))


def _routes(loads: DataFrame, shards: int) -> DataFrame:
    """One row per shard: how many documents it keeps, and where its overflow goes.

    Overflow forms a queue that travels clockwise. Starting behind the shard where the
    queue is empty, the n-th overflowing document gets the n-th free place.
    """
    everything = Window.partitionBy()
    total = F.sum("load").over(everything)
    room = F.floor(total / shards) + (F.col("turn") < total % shards).cast("long")
    net = F.sum(F.col("load") - F.col("room")).over(Window.orderBy("turn"))
    empty = F.min(F.struct("net", "turn")).over(everything)["turn"]
    clockwise = Window.orderBy(F.pmod(F.col("turn") - F.col("empty") - 1, F.lit(shards)))
    before = clockwise.rowsBetween(Window.unboundedPreceding, -1)
    flow = (loads.withColumn("room", room).withColumn("net", net).withColumn("empty", empty)
            .withColumn("free", F.greatest(F.col("room") - F.col("load"), F.lit(0)))
            .withColumn("over", F.greatest(F.col("load") - F.col("room"), F.lit(0)))
            .select("home", "load", "room", "free", "over", F.coalesce(F.sum("over").over(before), F.lit(0)).alias("over_from"),
                    F.coalesce(F.sum("free").over(before), F.lit(0)).alias("free_from")))
    free = F.filter(F.collect_list(F.struct("free_from", "free", "home", "load")).over(everything),
                    lambda x: (x["free"] > 0) & (x["free_from"] < F.col("over_from") + F.col("over"))
                    & (x["free_from"] + x["free"] > F.col("over_from")))
    return flow.select("home", "room", "over_from", free.alias("free"))


def place_rows(rows: DataFrame, shards: int, virtual_nodes: int = 128) -> DataFrame:
    """Add shard and slot to ``rows``, a stored table with a unique long ``row`` and a ``place`` on the ring.

    ``row`` must come from monotonically_increasing_id(): its upper bits name the task
    that wrote the row, which cuts a shard's rows into pieces that are ranked separately.
    """
    spark = rows.sparkSession
    homes = ring(spark, shards, virtual_nodes)
    if places(shards, virtual_nodes) <= SMALL_RING:
        homes = F.broadcast(homes)
    piece = F.shiftright("row", 33)
    rows = rows.join(homes, "place").withColumn("piece", piece)
    counts = rows.groupBy("home", "piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("home").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("home", "piece", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("from"))
    loads = (turns(spark, shards, virtual_nodes)
             .join(counts.groupBy("home").agg(F.sum("n").alias("n")), "home", "left")
             .select("home", "turn", F.coalesce("n", F.lit(0)).alias("load")))
    rank = F.col("from") + F.row_number().over(Window.partitionBy("home", "piece").orderBy("row")) - 1
    ranked = (rows.join(counts.drop("n"), ["home", "piece"]).withColumn("rank", rank)
              .join(F.broadcast(_routes(loads, shards)), "home"))  # one row for each shard
    queue = F.col("over_from") + F.col("rank") - F.col("room")
    to = F.get(F.filter("free", lambda x: queue < x["free_from"] + x["free"]), F.lit(0))
    stays = F.col("rank") < F.col("room")
    return (ranked.withColumn("to", F.when(~stays, to))
            .withColumn("shard", F.when(stays, F.col("home")).otherwise(F.col("to.home")))
            .withColumn("slot", F.when(stays, F.col("rank"))
                        .otherwise(F.col("to.load") + queue - F.col("to.free_from")).cast("long"))
            .drop("home", "piece", "from", "rank", "room", "over_from", "free", "to", "place"))


def _numbered(docs: DataFrame, key: str, on_ring: int, **columns: Column) -> DataFrame:
    return materialize(docs.select(*[c.alias(k) for k, c in columns.items()],
                                   F.pmod(F.xxhash64(F.col(key)), F.lit(on_ring)).alias("place"),
                                   F.monotonically_increasing_id().alias("row")))


def shard_assignments(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                      virtual_nodes: int = 128) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document.

    Shard counts are at most one apart (law "rows"); slots of a shard run from 0 without
    gaps. size is the text's UTF-8 bytes plus ``OVERHEAD``; a NULL text has none and the
    checksum of no bytes. Repeated rows and NULL ids are placed like any other; an id that
    fills its home shard alone flows on to the next ones. grown_shard is always NULL, since
    loads, not ids alone, decide. Other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = _numbered(docs, doc_id, places(shards, virtual_nodes), doc_id=F.col(doc_id),
                     size=F.octet_length(content).cast("long") + OVERHEAD, text_crc32=F.crc32(content.cast("binary")))
    return (place_rows(rows, shards, virtual_nodes)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", virtual_nodes: int = 128) -> DataFrame:
    """``docs`` with all their columns plus shard and slot, which replace columns of these names."""
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = _numbered(docs, doc_id, places(shards, virtual_nodes), doc=F.struct(*[docs[f"`{c}`"] for c in kept]))
    placed = place_rows(rows.select("row", "place"), shards, virtual_nodes)
    return rows.join(placed, "row").select("doc.*", F.col("shard").cast("int"), "slot")
