"""Finding benchmark items inside training documents.

An item is short and a document can be very long, so their similarity says
little; what counts is containment, the share of the item's word shingles that
the document has.

Items are put into classes of doubling size.  Each item's signature is the
smallest hashes of its shingles, as in MinHash, and its length is that of the
class: one more than can be missing from the largest item of the class at the
wanted containment.  A document that contains enough of an item therefore has
part of its signature and can't be overlooked.  An item with fewer words than a
shingle is one shorter shingle.

The texts are read once, for the shingles that are probably in some item: a bit
field of fixed size tells them from the rest.  From there on everything is a
join of tables: shingles with signatures for the candidates, then candidates
with all shingles of their items, which are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, islice
from math import floor
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrina.llm.tables import stored
from vitrina.llm.text import utf8
from vitrina.operators.joins import balanced_join
from vitrina.session import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
FILTER_BITS = 1 << 26
SHINGLES_AT_ONCE = 1 << 16
NO_WORD = bytes(32 if b < 48 or 57 < b < 97 or 122 < b < 128 else b for b in range(256))
# Punctuation and symbols beyond ASCII.
MARKS = re.compile("[\u00a1-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\uff01-\uff0f\uff1a-\uff20]")
# Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def words(text: bytes) -> list[bytes]:
    """The words without case, punctuation and symbols; in scripts without spaces, each character is one."""
    text = text.decode().lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", MARKS.sub(" ", text))
    return text.encode().translate(NO_WORD).split()


def shingles(words: list[bytes], width: int) -> Iterator[bytes]:
    """The runs of ``width`` words."""
    return map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))


def signature(whole: set[bytes], containment: float) -> tuple[list[bytes], int]:
    """The shingles with the smallest hashes, and how many of them a text with enough of the item has at least."""
    largest = (1 << len(whole).bit_length()) - 1
    kept = sorted(whole, key=xxh64_intdigest)[:floor(largest * (1 - containment) + 1e-9) + 1]
    return kept, len(kept) - floor(len(whole) * (1 - containment) + 1e-9)


def _item_shingles(text: str, width: int, containment: float) -> Column:
    """An item's shingles, their width and its signature."""

    @F.arrow_udf("struct<width: int, whole: array<string>, kept: array<string>, least: int>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for own in map(words, utf8(texts)):
            size = min(width, len(own))
            whole = set(shingles(own, size)) if own else set()
            kept, least = signature(whole, containment)
            rows.append((size, sorted(whole), kept, least))
        kinds = [pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.int32()]
        columns = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["width", "whole", "kept", "least"])

    return run(text)


def _bit_field(items: DataFrame) -> np.ndarray:
    """A set bit for the CRC-32 of each shingle of the items; as large for a large benchmark as for a small one."""
    bit = F.crc32(F.col("shingle").cast("binary")).bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = items.select(F.explode("whole").alias("shingle")).select(bit.alias("bit"))
    cells = bits.groupBy(F.expr("shiftright(bit, 6)").alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set")).toArrow()
    field = np.zeros(FILTER_BITS // 64, np.int64)
    field[cells["cell"].to_numpy()] = cells["set"].to_numpy()
    return field


def _shingles_in(text: str, widths: list[int], field: np.ndarray) -> Column:
    """The different shingles of a text whose bit is set."""

    @F.arrow_udf("array<string>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for own in map(words, utf8(texts)):
            found = set()
            for width in widths:
                for some in batched(shingles(own, width), SHINGLES_AT_ONCE):
                    bits = np.fromiter(map(crc32, some), np.int64, len(some)) & (FILTER_BITS - 1)
                    found.update(some[i] for i in np.flatnonzero(field[bits >> 6] >> (bits & 63) & 1))
            rows.append(list(found))
        return pa.array(rows, pa.list_(pa.string()))

    return run(text)


def _search(docs: DataFrame, benchmark: DataFrame, width: int, containment: float) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``text_id`` of documents with shingles of items, and the items that each of these texts contains.

    Equal texts have one ``text_id`` and are searched once.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).dropna().distinct()
    items = items.select(F.monotonically_increasing_id().alias("item"), "item_id",
                         _item_shingles("text", width, containment).alias("own"))
    items = stored(items.select("item", "item_id", "own.*"), "benchmark-items")
    widths = sorted(r.width for r in items.select("width").distinct().collect() if r.width)
    hits = stored(docs.select("doc_id", F.md5("text").alias("text_id"),
                              F.explode(_shingles_in("text", widths, _bit_field(items))).alias("shingle")), "benchmark-shingles")
    texts = hits.select("text_id", "shingle").distinct()

    signatures = items.select(F.explode("kept").alias("shingle"), "item", "least")
    candidates = balanced_join(texts, signatures, ["shingle"], ["shingle"]).groupBy("text_id", "item", "least").count()
    candidates = candidates.where("count >= least").select("text_id", "item")
    wanted = balanced_join(candidates, items.select("item", "item_id", "whole"), ["item"], ["item"])
    wanted = wanted.select("text_id", "item", "item_id", F.size("whole").alias("size"), F.explode("whole").alias("shingle"))
    share = (F.count("*") / F.col("size")).alias("containment")
    found = wanted.join(texts, ["text_id", "shingle"]).groupBy("text_id", "item", "item_id", "size").agg(share)
    found = found.where(F.col("containment") >= containment - 1e-9).select("text_id", "item_id", "containment")
    return hits.select("doc_id", "text_id").distinct(), found


def find_items(docs: DataFrame, benchmark: DataFrame, width: int = SHINGLE_WORDS,
               containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; rows that repeat both count once.  An item with fewer words than a
    shingle is found wherever these words stand together.  Items without an id
    or without words are not looked for, and null or empty texts contain nothing.
    """
    documents, found = _search(docs, benchmark, width, containment)
    return balanced_join(documents, found, ["text_id"], ["text_id"]).select("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = SHINGLE_WORDS,
                      containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` in which no item is found, with their own columns."""
    _, found = _search(docs.select(F.lit(None).alias("doc_id"), "text"), benchmark, width, containment)
    rows = docs.select(F.struct("*").alias("row"), F.md5("text").alias("text_id"))
    found = found.select("text_id", F.lit(True).alias("found")).distinct()
    return balanced_join(rows, found, ["text_id"], ["text_id"], "left").where("found is null").select("row.*")


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
