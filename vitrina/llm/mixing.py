"""Interleaving sources so that every stretch of the corpus follows target weights.

The mix is a schedule in the sense of proportionate fairness (Baruah et al.,
1996).  Each source is cut into blocks of documents.  Its i-th block is
released at ``floor((i - 1) / w)`` and due at ``ceil(i / w)``, ``w`` being the
source's share, and each slot of the mix goes to the released block that is
due first.  At any point every source is then less than one block away from
its exact share.

The schedule is worked out for the whole mix with exact shares, one step for
each block, and joined to the documents as a table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.joins import balanced_join
from vitrina.session import checkpoint_root, read_table

BLOCK_ROWS = 32
CELLS = 1 << 13
EXPONENT = 0.8


def tempered_weights(rows: Mapping[str | None, int], exponent: float = EXPONENT) -> dict[str | None, float]:
    """Weights in proportion to ``rows ** exponent``: below 1, small sources gain and large ones lose."""
    return {source: n ** exponent for source, n in rows.items()}


def whole_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in exactly the proportions of the weights as they are written in decimals."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = math.lcm(*[w.denominator for w in exact.values()])
    return {s: int(w * scale) for s, w in exact.items()}


def schedule(weights: Sequence[int], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """The source and its block for each slot, by earliest deadline first, until all have had their ``blocks``."""
    total, left = sum(weights), len(weights)
    waiting, ready, now = [(0, i, 0) for i in range(left)], [], 0
    while left:
        while waiting and waiting[0][0] <= now:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // weights[i]), i, block))
        _, i, block = heapq.heappop(ready)
        yield i, block
        heapq.heappush(waiting, ((block + 1) * total // weights[i], i, block + 1))
        left -= block + 1 == blocks[i]
        now += 1


def schedule_table(spark: SparkSession, weights: Mapping[str, int], blocks: Mapping[str, int]) -> DataFrame:
    """``name``, ``block`` and ``slot`` of the whole :func:`schedule`.

    One task writes it step by step and holds only one block of each source.
    """
    names = list(weights)
    shares, needed = [weights[n] for n in names], [blocks[n] for n in names]

    def write(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for steps in batched(enumerate(schedule(shares, needed)), 1 << 16):
            yield pa.record_batch({
                "name": pa.array([names[i] for _, (i, _) in steps], pa.string()),
                "block": pa.array([block for _, (_, block) in steps], pa.int64()),
                "slot": pa.array([slot for slot, _ in steps], pa.int64())})

    return spark.range(0, 1, 1, 1).mapInArrow(write, "name string, block long, slot long")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source_column: str = "source",
                block_rows: int = BLOCK_ROWS, cells: int = CELLS) -> DataFrame:
    """The rows of ``docs`` as ``row`` (a struct) with their ``position`` in the mix and ``epoch``.

    The mix is as long as it takes to place every document once.  A source
    that runs out before that starts again from its first document, in the
    next ``epoch``, so the weights hold to the end and nothing is left out.
    Reading in order of ``position`` (from 0, no gaps) gives the mix.

    ``weights`` maps sources to positive numbers; a source that it doesn't name
    has no part in the mix.  Without it, :func:`tempered_weights` apply.  Null
    is a source like any other.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    order = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    # A null source is the empty name, any other has a sign before it.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_column}`").cast("string")), F.lit("")).alias("name")
    cell = F.pmod(order, F.lit(cells)).alias("cell")
    counts = docs.groupBy(name, cell).count().checkpoint()
    rows = {r.name: r.n for r in counts.groupBy("name").agg(F.sum("count").alias("n")).orderBy("name").collect()}
    sources = {name: name[1:] if name else None for name in rows}
    weights = tempered_weights({s: rows[name] for name, s in sources.items()}) if weights is None else weights
    shares = whole_weights({name: weights[s] for name, s in sources.items() if weights.get(s, 0) > 0})
    slots = schedule_table(spark, shares, {name: -(-rows[name] // block_rows) for name in shares}).checkpoint()

    source = Window.partitionBy("name")
    before = source.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("name", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"),
                          F.sum("count").over(source).alias("n"))
    first = first.join(slots.groupBy("name").agg((F.count("*") * block_rows).alias("places")), "name")
    rank = F.row_number().over(Window.partitionBy("name", "cell").orderBy("order")) - 1
    ranked = docs.select(F.struct("*").alias("row"), order.alias("order"), name, cell).withColumn("rank", rank)
    ranked = balanced_join(ranked, first, ["name", "cell"], ["name", "cell"], salt_by=["order"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("first"))
    turns = F.sequence(F.lit(0).cast("long"), F.floor((F.col("places") - 1 - F.col("rank")) / F.col("n")))
    placed = ranked.select("row", "name", "rank", "n", F.explode(turns).alias("epoch"))
    place = F.col("rank") + F.col("epoch") * F.col("n")
    placed = placed.select("row", "name", "epoch", F.floor(place / block_rows).alias("block"), (place % block_rows).alias("within"))
    # A block has at most ``block_rows`` documents, so no key is hot.
    placed = balanced_join(placed, slots, ["name", "block"], ["name", "block"], salts=1, salt_by=["within"])
    return placed.select("row", (F.col("slot") * block_rows + F.col("within")).alias("position"), "epoch")


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The documents in the order of the mix with their own columns; those of small sources can come more than once."""
    return mix_sources(docs, weights).orderBy("position").select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix of all sources by tempered weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return mix_sources(docs).select("row.doc_id", "row.source", "position", "epoch")
