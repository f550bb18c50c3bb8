"""Removing passages that stand more than once in a corpus.

A window is a fixed number of consecutive words.  Every word inside a window
whose words also stand somewhere else, in another document or the same one, is
removed.

Comparing all windows of full width would move every word of the corpus many
times over.  So windows are compared level by level, each level about twice as
wide as the one before: a window can only be repeated if the shorter ones inside
it are.  What isn't repeated at one width is dropped, what is goes on to the
next, until the full width is reached or nothing is left.

At each width below the full one, a window is represented by the shorter window
inside it with the smallest hash.  Equal windows have the same representative,
and neighbours mostly share theirs, so only about one position in fourteen is
compared at the first level.  Texts that are equal as a whole are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrina.llm.tables import beside_texts, stored
from vitrina.llm.text import utf8
from vitrina.session import read_table

WIDTH = 35
SHORTEST = 9  # no level is narrower than half of this
WORDS_AT_ONCE = 1 << 17
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def level_widths(width: int, shortest: int = SHORTEST) -> list[int]:
    """Widths to compare, each at most twice the one before; the last is ``width``."""
    widths = [width]
    while widths[0] > shortest:
        widths.insert(0, (widths[0] + 1) // 2)
    return widths


def window_hashes(words: np.ndarray, width: int, factor: np.uint64) -> np.ndarray:
    """A hash of every ``width`` consecutive entries of ``words``."""
    count = max(0, len(words) - width + 1)
    found = np.zeros(count, np.uint64)
    for i in range(width):
        found = found * factor + words[i:i + count]
    return found


def first_least(values: np.ndarray, reach: int) -> np.ndarray:
    """For each run of ``reach`` values, the place of its smallest value (the first, if tied)."""
    at, done = np.arange(len(values)), 1
    while done < reach:
        step = min(done, reach - done)
        early, late = at[:-step], at[step:]
        at = np.where(values[late] < values[early], late, early)
        done += step
    return at


def _stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The number of the first text, the hashes of all words, and the words in each text, for some texts at a time."""
    first, hashes, size = 0, [], 0
    for row, text in enumerate(utf8(texts)):
        words = text.split()
        hashes.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
        size += len(words)
        if size >= WORDS_AT_ONCE:
            yield first, np.concatenate(hashes), np.array([*map(len, hashes)])
            first, hashes, size = row + 1, [], 0
    if hashes:
        yield first, np.concatenate(hashes), np.array([*map(len, hashes)])


def _open_starts(counts: np.ndarray, width: int, spans: list | None) -> np.ndarray:
    """Whether a window that starts at each word lies within its text and is still a candidate."""
    total = int(counts.sum())
    text = np.repeat(np.arange(len(counts)), counts)
    inside = text[:total - width + 1] == text[width - 1:]
    if spans is None:
        return inside
    still = np.zeros(total + 1, np.int64)
    for begin, own in zip(np.cumsum(counts) - counts, spans):
        own = np.asarray(own)
        np.add.at(still, begin + (own >> 32), 1)
        np.add.at(still, begin + (own & 0xFFFFFFFF), -1)
    return inside & (np.cumsum(still)[:len(inside)] > 0)


def _candidates(texts: DataFrame, length: int, width: int) -> DataFrame:
    """What to compare at one level: for each run of windows with one representative, its hashes and its span.

    A span holds the first start in its upper and the end of the starts in its lower half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {c: batch.column(c).to_numpy() for c in ("text_key", "text_check", "first", "copies")}
            known = batch.column("spans").to_pylist() if "spans" in batch.schema.names else None
            for first, words, counts in _stretches(batch.column("text")):
                if len(words) < width:
                    continue
                own = known and known[first:first + len(counts)]
                starts = np.nonzero(_open_starts(counts, width, own))[0]
                hashes = [window_hashes(words, length, f) for f in FACTORS]
                at = first_least(hashes[0], width - length + 1)[starts]
                new = np.ones(len(at), bool)
                new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
                ends = starts[np.append(np.nonzero(new)[0][1:] - 1, len(at) - 1)] + 1 if len(at) else starts
                at, starts = at[new], starts[new]
                row = np.repeat(np.arange(len(counts)), counts)[starts]
                begin = (np.cumsum(counts) - counts)[row]
                yield pa.RecordBatch.from_pydict({
                    **{c: key[first + row] for c, key in keys.items()},
                    "value": hashes[0][at].view(np.int64), "check": (hashes[1][at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "span": (starts - begin << 32) + ends - begin})

    return texts.mapInArrow(run, "text_key long, text_check long, first long, copies long, value long, check int, span long")


def _joined(spans: Column | str) -> Column:
    """Each list of spans with adjacent ones made one."""

    @F.arrow_udf("array<long>")
    def run(spans: pa.Array) -> pa.Array:
        lists = spans.combine_chunks() if isinstance(spans, pa.ChunkedArray) else spans
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        order = np.lexsort((flat, owner))
        start, stop, owner = flat[order] >> 32, flat[order] & 0xFFFFFFFF, owner[order]
        new = np.ones(len(flat) + 1, bool)
        new[1:-1] = (start[1:] != stop[:-1]) | (owner[1:] != owner[:-1])
        flat = (start[new[:-1]] << 32) + stop[new[1:]]
        offsets = np.searchsorted(owner[new[:-1]], np.arange(len(lists) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))

    return run(spans)


def repeated_spans(texts: DataFrame, width: int = WIDTH, shortest: int = SHORTEST) -> DataFrame:
    """Where repeated windows start: ``text_key``, ``text_check``, ``copies`` and ``spans`` for each text with any.

    ``texts`` has ``text_key`` and ``text_check`` (which together tell texts
    apart), ``row_key`` and ``text``.
    """
    key = ["text_key", "text_check"]
    several = texts.groupBy(key).agg(F.count("*").alias("copies"), F.min("row_key").alias("first")).where("copies > 1")
    several = beside_texts(stored(several, "copies"), F.lit(40))
    first = F.coalesce("first", "row_key").alias("first")
    single = texts.join(several, key, "left").where("first is null or first = row_key").select(
        *key, first, F.coalesce("copies", F.lit(1)).alias("copies"), "text")
    for length in level_widths(width, shortest):
        rows = stored(_candidates(single, length, width), f"windows-{length}")
        repeated = rows.groupBy("value", "check").agg(F.sum("copies").alias("n")).where("n > 1").select("value", "check")
        left = rows.join(stored(repeated, "repeated"), ["value", "check"], "left_semi")
        spans = left.groupBy(*key, "first").agg(F.max("copies").alias("copies"), F.collect_set("span").alias("spans"))
        spans = stored(spans.withColumn("spans", _joined("spans")), "spans")
        if length == width or spans.isEmpty():
            return spans.select(*key, "spans")
        single = texts.join(beside_texts(spans, F.size("spans") * 8 + 48), key).where("first = row_key").select(
            *key, "first", "copies", "text", "spans")


def _cut(text: Column | str, spans: Column | str, width: int) -> Column:
    """Each text without the words in the windows that start in its spans."""

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, own in zip(utf8(texts), spans.to_pylist()):
            words = text.split()
            kept, at = [], 0
            for span in own or ():
                kept += words[at:max(at, span >> 32)]
                at = (span & 0xFFFFFFFF) + width - 1
            kept += words[at:]
            found.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(found, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}))

    return run(text, spans)


def remove_repeats(docs: DataFrame, width: int = WIDTH, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) for every row of ``docs``.

    Words are runs of anything but ASCII white space, compared as they are.
    Nothing is left of a passage of ``width`` or more words that stands twice,
    not even its first copy.  Null and empty texts have no words.  Repeated rows
    are copies of each other.  Columns other than ``doc_id`` and ``text`` are
    not read.
    """
    key = F.xxhash64("text").alias("text_key"), F.xxhash64(F.lit(width), "text").alias("text_check")
    texts = docs.select("doc_id", *key, F.xxhash64("doc_id").alias("row_key"), "text")
    spans = repeated_spans(texts.where("text is not null").drop("doc_id"), width, shortest)
    spans = beside_texts(spans, F.size("spans") * 8 + 40)
    return texts.join(spans, ["text_key", "text_check"], "left").select(
        "doc_id", _cut("text", "spans", width).alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and the SHA-256 of the rest."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
