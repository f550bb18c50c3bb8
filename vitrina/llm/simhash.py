"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint: each bit is the majority of that bit
over the hashes of the document's word shingles, so documents that share most
shingles differ in few bits.  Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and linked documents form groups.

Fingerprints are compared exactly, in tiles, with numpy's exclusive-or and bit
counts.  Within a task they are sorted by population count, so a pair of tiles
whose counts differ by more than the radius is skipped.  Which fingerprints
meet in a task follows from the pigeonhole principle: cut 64 bits into
``max_distance + 1`` blocks and two fingerprints within the radius agree on at
least one whole block.  A block value shared by more fingerprints than a task
should hold is cut again on the bits that are left; after a few cuts so few
bits are free that a bucket cannot be large.  No link is lost and no task
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrina.llm.components import connected_components
from vitrina.llm.text import utf8
from vitrina.operators.joins import balanced_join
from vitrina.session import checkpoint_root, read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
GROUP_ROWS = 4096  # fingerprints compared in one group
TILE = 512  # fingerprints on a side of one comparison
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; 0 for a text without words.

    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, 1 << 16), ">u8")):
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in utf8(texts)), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return run(text)


def close_pairs(prints: np.ndarray, max_distance: int, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_distance`` bits, tile pair by tile pair.

    ``prints`` must be sorted by population count.
    """
    ones = np.bitwise_count(prints).astype(np.int64)
    for i in range(0, len(prints), tile):
        rows = prints[i:i + tile, None]
        most = ones[i:i + tile][-1]
        for j in range(i, len(prints), tile):
            if ones[j] - most > max_distance:
                break  # so are all later tiles
            left, right = np.nonzero(np.bitwise_count(rows ^ prints[None, j:j + tile]) <= max_distance)
            upper = left + i < right + j
            yield left[upper] + i, right[upper] + j


def _spanning_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs connect, at most one per fingerprint."""
    prints = np.unique(prints)
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, max_distance):
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    linked = np.nonzero(root != np.arange(len(prints)))[0]
    return prints[linked], prints[root[linked]]


def _blocks(bits: int, parts: int) -> list[int]:
    """The set bits of ``bits`` cut into ``parts`` masks of about equal size."""
    places = [i for i in range(64) if bits >> i & 1]
    return [sum(1 << p for p in block.tolist()) for block in np.array_split(np.array(places, int), parts) if len(block)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_distance`` bits into their groups.

    ``prints`` has one column of distinct longs.  The links connect exactly
    what the close pairs connect, without listing every pair of a dense group.
    """
    checkpoint_root(prints.sparkSession)

    def compare(table: pa.Table) -> pa.Table:
        a, b = _spanning_links(table.column("fp").to_numpy().view(np.uint64), max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    children = {0: _blocks(ALL_BITS, max_distance + 1)}
    rows = prints.select(F.col(f"`{prints.columns[0]}`").alias("fp"), F.lit(0).cast("long").alias("mask"))
    found = []
    while True:
        cut = F.create_map(*[x for mask, blocks in children.items() for x in (
            F.lit(_signed(mask)).cast("long"), F.array(*[F.lit(_signed(mask | b)).cast("long") for b in blocks]))])
        rows = rows.select("fp", F.explode(cut[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "value").count().checkpoint()
        total = sizes.agg(F.sum("count")).first()[0] or 0
        crowded = sizes.where(F.col("count") > group_rows)
        split = bool(crowded.take(1))
        few = rows.join(crowded, ["mask", "value"], "left_anti") if split else rows
        groups = F.pmod(F.xxhash64("mask", "value"), F.lit(total // group_rows + 1))
        found.append(few.groupBy(groups.alias("part")).applyInArrow(compare, "a long, b long"))
        if not split:
            break
        rows = rows.join(crowded, ["mask", "value"], "left_semi").select("fp", "mask").checkpoint()
        children = {m | b: _blocks(ALL_BITS & ~(m | b), max_distance + 1) for m, bs in children.items() for b in bs}
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Per document: ``doc_id``, hashes of its id and text, ``fp``, ``root`` (its group) and ``component_id``."""
    checkpoint_root(docs.sparkSession)
    text, doc_id = F.col(f"`{text_column}`"), F.col(f"`{id_column}`")
    rows = docs.select(
        doc_id.alias("doc_id"), *_identity(doc_id, text), simhash(text, shingle_words).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    stars = connected_components(link_fingerprints(prints.select("fp"), max_distance))
    members = prints.join(stars, prints.fp == stars.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    members = members.join(smallest, "root").select("fp", "root", "component_id")
    return balanced_join(rows, members, ["fp"], ["fp"], "inner", salt_by=["id_hash", "text_hash"])


def _identity(doc_id: Column, text: Column) -> tuple[Column, Column]:
    return F.xxhash64(doc_id).alias("id_hash"), F.xxhash64(text).alias("text_hash")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the smallest id among the documents that can be
    reached over links, the document itself included.  Each input row gives
    one output row, repeated ids too.  Texts that are null, empty or blank have
    fingerprint zero and are linked like any other.  A null id stays null and
    takes part in its group; a group without any id has a null component.
    Other columns of ``docs`` are not read.  An empty table gives an empty one.
    """
    grouped = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    return grouped.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one document left of each group: that with the smallest id.

    Rows without an id are kept only if no row of their group has one.  All
    columns are returned as they are, whatever their names.
    """
    rows = _grouped(docs, id_column, text_column, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    kept = rows.groupBy("root").agg(F.min_by(F.struct("id_hash", "text_hash"), order).alias("keep")).select("keep.*")
    keys = ["id_hash", "text_hash"]
    whole = docs.select(*_identity(F.col(f"`{id_column}`"), F.col(f"`{text_column}`")), F.struct("*").alias("row"))
    return whole.join(kept.distinct(), keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
