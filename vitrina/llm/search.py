"""Ranked search of a whole corpus for a set of queries.

A document's score adds up, over the query's words, how rare the word is and how
often the document has it for its length (as in BM25, in whole numbers).

Scoring every document for every query would mean reading every text for each of
them.  Instead every document gets a Bloom signature of its words.  Signatures
are stored bit-sliced: for each bit, one bitmap over the documents of a block.
The bitmaps of a word's bits, joined by "and", show which documents may have it;
none that has it is missing.  Words that occur several times are entered again
for each of a few counts, so the bitmaps also limit how often a word can occur.
Adding up the most that each word can give yields an upper bound for every
document.  Only documents whose bound reaches the score of the worst result
found so far are read again and scored exactly; no other can be among the best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrina.llm.tables import beside_texts, stored
from vitrina.llm.text import utf8
from vitrina.session import read_table

TOP = 10
COUNTS = np.array([1, 2, 3, 4, 6, 10, 20])  # a word is entered once for each of these that its count reaches
HASHES = 3
BITS = 16  # of a signature for each entry of the fullest document in its block
BLOCK_ROWS = 1024
BLOCK_BYTES = 4 << 20
MOST_BITS = 1 << 20
QUERY_BYTES = 1 << 20  # text of the queries that are answered together
SEEDS = 5  # times as many documents as wanted are scored first
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def terms(text: bytes) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(TERMS).split()


def slice_numbers(hashes: np.ndarray, level: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for a word with a count of at least ``COUNTS[level]``, in ``HASHES`` columns."""
    mixed = (hashes + level.astype(np.uint64))[..., None] * MIX
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * MIX[0] >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def _signatures(docs: DataFrame) -> DataFrame:
    """Blocks of documents: ``keys``, ``lengths`` (numbers of terms), ``bits``, and ``slices``, a bitmap for each bit."""

    def entries(text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        counts = Counter(terms(text))
        hashes = np.fromiter(map(xxh64_intdigest, counts), np.uint64, len(counts))
        levels = np.searchsorted(COUNTS, np.fromiter(counts.values(), np.int64, len(counts)), "right")
        return counts.total(), np.repeat(hashes, levels), np.concatenate([np.arange(n) for n in levels.tolist()] or [levels])

    def block(keys: list, rows: list) -> dict:
        bits = min(MOST_BITS, BITS * len(rows[-1][1]))
        slices = np.zeros((bits, (len(rows) + 7) // 8), np.uint8)
        place = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
        numbers = slice_numbers(*(np.concatenate([r[i] for r in rows]) for i in (1, 2)), bits)
        np.bitwise_or.at(slices, (numbers, place[:, None] >> 3), np.uint8(128) >> (place[:, None] & 7).astype(np.uint8))
        return {"keys": keys, "lengths": [r[0] for r in rows], "bits": bits, "slices": slices.tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema({"keys": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "bits": pa.int64(), "slices": pa.binary()})
        for batch in batches:
            rows = [(entries(t), key) for t, key in zip(utf8(batch.column("text")), batch.column("key").to_pylist())]
            rows = sorted((r for r in rows if r[0][0]), key=lambda r: len(r[0][1]))
            while rows:  # the fullest documents first
                most = max(8, min(BLOCK_ROWS, 8 * BLOCK_BYTES // (BITS * len(rows[-1][0][1]))))
                own, rows = rows[-most:], rows[:-most]
                yield pa.RecordBatch.from_pylist([block([r[1] for r in own], [r[0] for r in own])], kind)

    return docs.mapInArrow(run, "keys array<long>, lengths array<long>, bits long, slices binary")


class Queries:
    """Some queries, with the weights of their terms in a corpus of ``documents`` with ``length`` terms in all."""

    def __init__(self, queries: list[set[bytes]], documents: int, length: int):
        self.queries, self.documents, self.length = queries, documents, length
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
        self.weights = np.zeros(len(self.numbers), np.int64)

    def weigh(self, found_in: dict[int, int]) -> None:
        """Set the weights from the number of documents that have each term."""
        for i in range(len(self.weights)):
            self.weights[i] = floor(1000 * log((2 * self.documents + 2) / (2 * found_in.get(i, 0) + 1)))

    def norm(self, length):
        """The part of a document's length in its scores."""
        return 10 + 90 * length * self.documents // self.length

    def scores(self, text: bytes, chosen: list[int]) -> list[int]:
        """The exact scores of a text for the chosen queries."""
        words = terms(text)
        counts, norm, gains = Counter(words), self.norm(len(words)), {}
        for term in self.numbers.keys() & counts.keys():
            often = counts[term]
            gains[term] = int(self.weights[self.numbers[term]]) * (10**9 * often // (1000 * often + 8 * norm))
        return [sum(gains[t] for t in self.queries[i] & gains.keys()) for i in chosen]

    def bounds(self, lengths: np.ndarray, bits: int, slices: bytes) -> Iterator[np.ndarray]:
        """For each query in turn, the most that each document of a block can score."""
        slices = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        hashes = np.fromiter(map(xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        most, norm = np.zeros((len(hashes), len(lengths))), self.norm(lengths)
        own, may, gain = np.arange(len(hashes)), np.uint8(255), 0
        for level, last in enumerate([*(COUNTS[1:] - 1).tolist(), None]):
            numbers = slice_numbers(hashes[own], np.full(len(own), level), bits)
            may = np.bitwise_and.reduce(slices[numbers], axis=1) & may
            some = may.any(axis=1)
            own, may = own[some], may[some]
            more = 10**9 * last // (1000 * last + 8 * norm) if last else 10**6
            most[own] += np.unpackbits(may, axis=1, count=len(lengths)) * (more - gain)
            gain = more
        for query in self.queries:
            rows = np.array([self.numbers[t] for t in query], int)
            yield self.weights[rows] @ most[rows]  # whole numbers below 2**53, so exact


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Ids and terms of the queries, in blocks of bounded size."""
    texts = queries.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).cast("binary").alias("text"))
    ids, found, size = [], [], 0
    for item_id, text in texts.toLocalIterator():
        ids.append(item_id)
        found.append(set(terms(bytes(text))))
        size += len(text)
        if size >= QUERY_BYTES:
            yield ids, found
            ids, found, size = [], [], 0
    if ids:
        yield ids, found


def _found_in(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """How many documents have each of the numbered terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in utf8(batch.column("text")):
                counts.update(numbers.keys() & terms(text))
            yield pa.RecordBatch.from_pydict({
                "term": pa.array([numbers[t] for t in counts], pa.int32()), "n": pa.array([*counts.values()], pa.int64())})

    rows = docs.select("text").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, rows.collect()))  # one row for each term of the queries


def _within_bounds(signatures: DataFrame, queries: Queries, least: dict[int, int] | None, top: int) -> DataFrame:
    """``query``, ``key`` and ``bound`` of the documents that can reach ``least``, or of the ``top`` of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, lengths = (np.asarray(batch.column(c)[i].values) for c in ("keys", "lengths"))
                bits, slices = (batch.column(c)[i].as_py() for c in ("bits", "slices"))
                for query, bounds in enumerate(queries.bounds(lengths, bits, slices)):
                    own = np.nonzero(bounds >= (least.get(query, 1) if least else 1))[0]
                    if least is None:
                        own = own[np.argsort(-bounds[own], kind="stable")[:top]]
                    if len(own):
                        yield pa.RecordBatch.from_pydict({
                            "query": np.full(len(own), query, np.int32), "key": keys[own], "bound": bounds[own].astype(np.int64)})

    return signatures.mapInArrow(run, "query int, key long, bound long")


def _scored(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the documents named by ``pairs`` of ``query`` and ``key``."""

    @F.arrow_udf("array<struct<query: int, score: long>>")
    def run(texts: pa.Array, chosen: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"query": pa.int32(), "score": pa.int64()}))
        return pa.array([
            [{"query": q, "score": s} for q, s in zip(own, queries.scores(text, own)) if s]
            for text, own in zip(utf8(texts), chosen.to_pylist())], kind)

    chosen = stored(pairs.groupBy("key").agg(F.collect_set("query").alias("chosen")), "chosen")
    read = docs.join(beside_texts(chosen, F.size("chosen") * 4 + 32), "key")
    return read.select("doc_id", F.explode(run("text", "chosen")).alias("found")).select("found.query", "doc_id", "found.score")


def _best(rows: DataFrame, top: int, *order: Column) -> DataFrame:
    """The first ``top`` rows of each query, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for every query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are not read.  Only scores above zero count, and of
    equal scores the smaller ``doc_id`` comes first (null before all).  Rows
    that share an ``item_id`` are one query.  Null and empty texts have no
    terms and are never found.  Repeated documents are ranked one by one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    signatures = stored(_signatures(docs.select("key", "text")), "signatures")
    documents, length = signatures.select(F.explode(F.arrays_zip("keys", "lengths")).alias("d")).agg(
        F.count("*"), F.sum("d.lengths")).first()
    id_type = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, score long").select(
        "item_id", "rank", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "score")
    for ids, texts in _query_blocks(queries) if documents else ():
        block = Queries(texts, documents, length)
        block.weigh(_found_in(docs, block.numbers))
        seeds = _within_bounds(signatures, block, None, SEEDS * top)
        seeds = _scored(docs, _best(seeds, SEEDS * top, F.desc("bound"), F.col("key")), block)
        worst = _best(seeds, top, F.desc("score")).where(F.col("rank") == top).select("query", "score")
        least = {-1: 0} | dict(map(tuple, worst.collect()))  # one row for each query
        found = _best(_scored(docs, _within_bounds(signatures, block, least, top), block), top, F.desc("score"), F.col("doc_id"))
        names = spark.createDataFrame([*enumerate(ids)], f"query int, item_id {id_type}")
        result = result.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
