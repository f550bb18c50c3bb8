"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a document goes to
the shard whose point follows its own place clockwise.  A shard takes no more
than its capacity, ``(1 + slack)`` times the mean; what overflows continues
clockwise to the next shard with room (Mirrokni, Thorup and Zadimoghaddam,
2016).  So the balance is guaranteed, while a change in the number of shards
moves few documents.

The ring is cut into a fixed number of cells, and cells are what shards take
or pass on.  Placing them reads only one row per cell, however many documents
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root, read_table

CELLS = 1 << 16
POINTS = 128


def _points(spark: SparkSession, shards: int, points: int, cells: int) -> DataFrame:
    """``place`` and ``shard`` of every point, for two laps so that a search clockwise never wraps."""
    shard, point = F.floor(F.col("id") / points).cast("int"), F.col("id") % points
    one_lap = spark.range(shards * points).select(
        shard.alias("shard"), F.pmod(F.xxhash64(shard, point), F.lit(cells)).alias("place"))
    return one_lap.union(one_lap.select("shard", F.col("place") + cells))


def place_cells(loads: DataFrame, shards: int, slack: float = 0.0, points: int = POINTS, cells: int = CELLS) -> DataFrame:
    """``loads`` (``cell``, ``load``, other columns) with the ``shard`` that takes each cell.

    In every pass, each unplaced cell asks the next shard clockwise that has
    room, and a shard takes its largest cells first until it is full.  A pass
    either places everything or fills a shard, so there are at most ``shards``
    passes over at most ``cells`` rows.
    """
    spark = loads.sparkSession
    checkpoint_root(spark)
    ring = _points(spark, shards, points, cells)
    room = F.ceil(F.sum("load") * (1 + slack) / shards)
    capacity = loads.agg(room).first()[0] or 1
    clockwise = Window.orderBy(F.desc("place"), F.col("cell").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("asked").orderBy(F.desc("load"), "cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = loads.withColumn("shard", F.lit(None).cast("int"))
    left = 1
    while left:
        taken = placed.where("shard is not null").groupBy("shard").agg(F.sum("load").alias("taken"))
        free = F.lit(capacity) - F.coalesce("taken", F.lit(0))
        open_points = ring.join(F.broadcast(taken), "shard", "left").select("place", "shard", free.alias("free")).where("free > 0")
        waiting = placed.where("shard is null").drop("shard").select("*", F.col("cell").alias("place"))
        asked = waiting.unionByName(
            open_points.select("place", F.struct("shard", "free").alias("point")), allowMissingColumns=True)
        asked = asked.withColumn("point", F.last("point", ignorenulls=True).over(clockwise)).where("cell is not null")
        asked = asked.select(*loads.columns, F.col("point.shard").alias("asked"), F.col("point.free").alias("free"))
        fits = F.coalesce(F.sum("load").over(before), F.lit(0)) < F.col("free")
        asked = asked.withColumn("shard", F.when(fits, F.col("asked"))).drop("asked", "free")
        seen = Observation()
        placed = placed.where("shard is not null").unionByName(asked).observe(
            seen, F.count_if(F.col("shard").isNull()).alias("left")).checkpoint()
        left = seen.get["left"]
    return placed


def assign_shards(docs: DataFrame, shards: int, load: Column, key: list[Column], slack: float = 0.0,
                  points: int = POINTS, cells: int = CELLS) -> DataFrame:
    """The rows of ``docs`` as ``row`` (a struct) with ``shard`` and ``slot``.

    ``load`` is what is balanced, for example a size in bytes; it must not be
    negative or null.  ``key`` holds the columns that give a row its place on
    the ring.  Slots count from 0 in each shard without gaps.  Rows that agree
    in the whole key share a cell, so the key should tell rows apart.  An
    empty table gives an empty one.
    """
    ring_hash = F.xxhash64(*key)
    keyed = docs.select(F.struct("*").alias("row"), ring_hash.alias("hash"), F.pmod(ring_hash, F.lit(cells)).alias("cell"))
    loads = docs.select(F.pmod(ring_hash, F.lit(cells)).alias("cell"), load.cast("long").alias("load")).groupBy("cell").agg(
        F.sum("load").alias("load"), F.count("*").alias("rows"))
    checkpoint_root(docs.sparkSession)
    placed = place_cells(loads.checkpoint(), shards, slack, points, cells)
    ahead = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("cell", "shard", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("hash")) - 1
    # One row for each cell, so at most ``cells`` rows are broadcast.
    return keyed.withColumn("place", place).join(F.broadcast(placed), "cell").select(
        "row", "shard", (F.col("first") + F.col("place")).alias("slot"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """All columns of ``docs`` with ``shard`` and ``slot``, in shards of near equal bytes.

    Columns of these names that ``docs`` already has are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = assign_shards(docs, shards, text_bytes(F.col("text")), [F.col("doc_id"), F.col("text")])
    return placed.select(*[F.col("row")[c].alias(c) for c in names], "shard", "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with its size and the CRC-32 of its text.

    ``law`` names what the shards keep: ``bytes``, sizes near equal.
    ``grown_shard`` is null, for under this law a place depends on all loads.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = assign_shards(docs, shards, F.col("size"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return placed.select(
        "row.*", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
