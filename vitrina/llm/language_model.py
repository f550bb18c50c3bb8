"""Scoring texts by how well a language model predicts them.

Two models are learned from the whole training corpus.  The plain one counts
words.  The other predicts by partial matching: a trie of byte contexts counts
which byte followed each context.  A byte is coded in the longest context that
knows it; every longer context that doesn't costs an escape, whose probability
follows from how many different bytes that context has seen (method C), and
the bytes known there are excluded below (Cleary and Witten, 1984; Moffat,
1990).

With the counts fixed after training, the probability of a byte depends only
on the run that it ends, so it is worked out once for each different run.  All
contexts that a run needs share its last bytes of context, so tasks do this
for some of these endings each.  A text is scored by looking up its runs in
the results, of which a task holds one part at a time.  Texts are taken as
their words in small letters with single spaces between them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.text import utf8
from vitrina.session import checkpoint_root, read_table

ORDER = 5  # bytes of context
BITS = 9  # of a symbol: 0 for the start or end of a text, else a byte plus one
SYMBOLS = 257
RUNS = 1 << 21  # runs of bytes whose probabilities a task has at hand at once
FREQUENT = 100_000  # words whose counts every task has at hand
PIECE = 1 << 20  # symbols handled at once
FLUSH = 1 << 19  # different words or runs that a task gathers before it passes them on


def plain_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def pieces(text: bytes) -> Iterator[np.ndarray]:
    """The symbols of a text with its end, in pieces that each begin with ``ORDER`` symbols of context."""
    symbols = np.zeros(len(text) + ORDER + 1, np.uint64)
    symbols[ORDER:-1] = np.frombuffer(text, np.uint8)
    symbols[ORDER:-1] += np.uint64(1)
    for start in range(0, len(text) + 1, PIECE):
        yield symbols[start:start + PIECE + ORDER]


def runs(symbols: np.ndarray) -> np.ndarray:
    """Each symbol after the first ``ORDER``, packed into one number with its context."""
    packed = np.zeros(len(symbols) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        packed = (packed << np.uint64(BITS)) | symbols[i:i + len(packed)]
    return packed


def batches(texts: Iterable[bytes], symbols: int = PIECE) -> Iterator[tuple[list[int], np.ndarray]]:
    """Runs of several texts at once, with the number of runs of each piece and the place of its text."""
    held, size = [], 0
    for place, text in enumerate(texts):
        for piece in pieces(text):
            held.append((place, runs(piece)))
            size += len(piece)
            if size >= symbols:
                yield [(p, len(r)) for p, r in held], np.concatenate([r for _, r in held])
                held, size = [], 0
    if held:
        yield [(p, len(r)) for p, r in held], np.concatenate([r for _, r in held])


class Lookup:
    """A hash table from numbers to their places, for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(len(keys)).bit_length() + 1))
        spots = self._spot(keys)
        self.places = np.argsort(spots, kind="stable")
        self.keys = np.append(keys[self.places], np.uint64(2**64 - 1))
        self.starts = np.searchsorted(spots[self.places], np.arange((1 << int(64 - int(self.bits))) + 1)).astype(np.int32)
        self.places = np.append(self.places, -1)

    def _spot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        spots = self._spot(keys)
        at, end = self.starts[spots], self.starts[spots + 1]
        found = np.where(self.keys[at] == keys, self.places[at], -1)
        left = np.nonzero((found < 0) & (at + 1 < end))[0]
        while len(left):
            at[left] += 1
            same = self.keys[at[left]] == keys[left]
            found[left[same]] = self.places[at[left[same]]]
            left = left[~same]
            left = left[at[left] + 1 < end[left]]
        return found


class Trie:
    """Contexts of 0 to ``ORDER`` symbols with what follows them.

    ``entries`` has, for each context length, packed runs and their counts.
    Whatever follows a context must follow its shorter ends too.
    """

    def __init__(self, entries: list[tuple[np.ndarray, np.ndarray]]):
        self.symbols, self.contexts = [], []
        shift = np.uint64(BITS)
        for length, (keys, counts) in enumerate(entries):
            contexts, owner = np.unique(keys >> shift, return_inverse=True)
            total = np.bincount(owner, counts, len(contexts))
            kinds = np.bincount(owner, minlength=len(contexts)).astype(float)
            level = {"find": Lookup(contexts), "total": total, "kinds": kinds}
            if length:
                # What the next shorter context has left when the symbols known here are excluded.
                shorter = self.contexts[-1]
                below = shorter["find"](contexts & np.uint64((1 << BITS * (length - 1)) - 1))
                same = self.symbols[-1]["find"](keys & np.uint64((1 << BITS * length) - 1))
                excluded = np.bincount(owner, self.symbols[-1]["count"][same], len(contexts))
                level["total_below"] = shorter["total"][below] - excluded
                level["kinds_below"] = shorter["kinds"][below] - kinds
            self.contexts.append(level)
            self.symbols.append({"find": Lookup(keys), "count": counts.astype(float)})
            if length == len(entries) - 1:
                self.top = np.log10(counts / (total + kinds)[owner])

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of the last symbol of each run after the others."""
        found = self.symbols[-1]["find"](keys)
        result = np.where(found >= 0, self.top[found] if len(self.top) else 0.0, 0.0)
        open_ = np.nonzero(found < 0)[0]
        longer = np.full(len(open_), -1)
        for length in range(len(self.contexts) - 1, -1, -1):
            level, symbols = self.contexts[length], self.symbols[length]
            own = keys[open_] & np.uint64((1 << BITS * (length + 1)) - 1)
            context = level["find"](own >> np.uint64(BITS))
            known = context >= 0
            total, kinds = np.zeros(len(own)), np.zeros(len(own))
            total[known], kinds[known] = level["total"][context[known]], level["kinds"][context[known]]
            escaped = longer >= 0
            if length + 1 < len(self.contexts):
                above = self.contexts[length + 1]
                total[escaped] = above["total_below"][longer[escaped]]
                kinds[escaped] = above["kinds_below"][longer[escaped]]
            place = symbols["find"](own)
            hit = place >= 0
            result[open_[hit]] += np.log10(symbols["count"][place[hit]] / (total + kinds)[hit])
            missed = ~hit & known & (kinds > 0)
            result[open_[missed]] += np.log10((kinds / np.maximum(total + kinds, 1))[missed])
            open_, longer = open_[~hit], np.where(known, context, longer)[~hit]
        kinds = self.contexts[0]["kinds"][0] if len(self.contexts[0]["kinds"]) else 0
        result[open_] -= log10(SYMBOLS - kinds) if kinds < SYMBOLS else 0
        return result


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``count`` over all texts; the empty word counts the ends of texts."""

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "count": pa.array(counts.values(), pa.int64())})

        for table in tables:
            for text in utf8(table.column(0)):
                counts.update(plain_words(text))
                counts[b""] += 1
                if len(counts) >= FLUSH:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def count_runs(docs: DataFrame) -> DataFrame:
    """``run`` and ``count`` for runs of ``ORDER`` bytes of context and one more; the counts of a run are still to be added up."""

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"run": pa.array(keys.view(np.int64)), "count": pa.array(counts.astype(np.int64))})

        for table in tables:
            for _, keys in batches(b" ".join(plain_words(text)) for text in utf8(table.column(0))):
                held.append(keys)
                size += len(keys)
                if size >= 8 * PIECE:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.select("text").mapInArrow(count, "run long, count long")


def shorten(keys: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ends of runs with ``length`` symbols of context, and their counts."""
    ends, owner = np.unique(keys & np.uint64((1 << BITS * (length + 1)) - 1), return_inverse=True)
    return ends, np.bincount(owner, counts, len(ends))


def build_trie(keys: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> Trie:
    """A trie for contexts with certain last two symbols.

    ``keys`` and ``counts`` are all runs with such contexts, ``short`` all runs
    of the corpus with one symbol of context.
    """
    return Trie([shorten(*short, n) for n in (0, 1)] + [shorten(keys, counts, n) for n in range(2, ORDER + 1)])


def run_probabilities(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``run`` and ``log``, the log10 probability of its last symbol, for every run of ``docs`` and ``training``."""
    checkpoint_root(docs.sparkSession)
    asked = count_runs(docs).select("run", F.lit(0).cast("long").alias("count"))
    every = count_runs(training).union(asked).groupBy("run").agg(F.sum("count").alias("count")).checkpoint()
    two = F.lit((1 << 2 * BITS) - 1)
    # At most SYMBOLS ** 2 rows.
    short = every.groupBy(F.col("run").bitwiseAND(two).alias("run")).agg(F.sum("count").alias("count")).where("count > 0").toArrow()
    short = short.column("run").to_numpy().astype(np.uint64), short.column("count").to_numpy()

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def flush() -> pa.RecordBatch:
            keys, counts = (np.concatenate(column) for column in zip(*held))
            seen = counts > 0
            logs = build_trie(keys[seen], counts[seen], short).log_probability(keys)
            return pa.record_batch({"run": pa.array(keys.view(np.int64)), "log": pa.array(logs)})

        for table in tables:
            if not table.num_rows:
                continue
            endings, keys, counts = (column.to_numpy() for column in table.columns)
            keys = keys.astype(np.uint64)
            # Runs with the table's last ending may go on in the next table.
            cut = int(np.searchsorted(endings, endings[-1]))
            if size + cut >= FLUSH and (cut or endings[-1] != last):
                held.append((keys[:cut], counts[:cut]))
                yield flush()
                held, size, keys, counts = [], 0, keys[cut:], counts[cut:]
            held.append((keys, counts))
            size += len(keys)
            last = endings[-1]
        if held:
            yield flush()

    ending = F.shiftright("run", BITS).bitwiseAND(two).alias("ending")
    return every.select(ending, "run", "count").repartition("ending").sortWithinPartitions("ending").mapInArrow(
        score, "run long, log double")


def share_runs(scored: DataFrame, held: int = RUNS) -> list[Broadcast]:
    """The rows of :func:`run_probabilities` for all tasks, in parts of about ``held`` runs.

    A run is in the part that its number modulo the number of parts gives,
    which is odd so that all symbols of a run count.
    """
    scored = scored.checkpoint()
    parts = -(-scored.count() // held) | 1
    shared = []
    for part in range(parts):
        own = scored.where(F.col("run") % parts == part).toArrow()
        find = Lookup(own.column("run").to_numpy().astype(np.uint64))
        shared.append(scored.sparkSession.sparkContext.broadcast((find, own.column("log").to_numpy())))
    return shared


def add_up_runs(texts: list[bytes], shared: list[Broadcast]) -> np.ndarray:
    """The log10 probability of each text and its end."""
    scores = np.zeros(len(texts))
    for owners, keys in batches(texts, 4 * PIECE):
        part = (keys % np.uint64(len(shared))).astype(np.int32)
        order = np.argsort(part, kind="stable") if len(shared) > 1 else np.arange(len(keys))
        ends = np.cumsum(np.bincount(part, minlength=len(shared)))
        logs = np.empty(len(keys))
        for model, own in zip(shared, np.split(order, ends[:-1])):
            if len(own):
                find, known = model.value
                logs[own] = known[find(keys[own])]
                if len(shared) > 1 and hasattr(model, "_path"):
                    # A broadcast keeps what it has read from its file; without this a task would come to hold all parts.
                    del find, known, model._value
        starts = np.cumsum([0] + [n for _, n in owners[:-1]])
        np.add.at(scores, [p for p, _ in owners], np.add.reduceat(logs, starts))
    return scores


def score_texts(docs: DataFrame, training: DataFrame, held_runs: int = RUNS, frequent: int = FREQUENT) -> DataFrame:
    """The columns of ``docs`` but ``text``, with the scores of every text by both models.

    ``n_tokens`` counts the words and one end, ``n_known`` those that the
    training texts have, and ``train_tokens`` all tokens there.  ``base_score``
    is the text's log10 probability by word counts plus one, ``score`` that by
    partial matching.  Null texts count as empty.  Without training texts all
    symbols are equally likely.

    The counts of the most frequent words are with every task.  All other words
    are joined with their counts, so every word is looked up, however many
    there are.  So is every run of bytes: tasks go through the runs in parts of
    about ``held_runs``.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(training).checkpoint()
    total = words.agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds")).first()
    tokens, kinds = total.tokens or 0, total.kinds
    top = words.orderBy(F.desc("count"), "word").limit(frequent).toArrow()
    counts = dict(zip(top.column("word").to_pylist(), top.column("count").to_pylist()))
    at_hand = docs.sparkSession.sparkContext.broadcast(counts)
    shared = share_runs(run_probabilities(docs, training), held_runs)

    @F.arrow_udf("struct<n_tokens: long, n_common: long, common: double, score: double, rare: array<binary>>")
    def score(texts: pa.Array) -> pa.Array:
        logs = {word: log10(count + 1) for word, count in at_hand.value.items()}
        rows, held, scores, size = [], [], [], 0
        for text in utf8(texts):
            words = plain_words(text)
            held.append(b" ".join(words))
            size += len(text)
            if size >= 4 * PIECE:
                scores.append(add_up_runs(held, shared))
                held, size = [], 0
            words.append(b"")
            known = [logs[word] for word in words if word in logs]
            rare = [word for word in words if word not in logs] if len(known) < len(words) else []
            rows.append((len(words), len(known), sum(known), rare))
        scores.append(add_up_runs(held, shared))
        n, common, logs_, rare = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(common, pa.int64()), pa.array(logs_, pa.float64()),
             pa.array(np.concatenate(scores)), pa.array(rare, pa.list_(pa.binary()))],
            ["n_tokens", "n_common", "common", "score", "rare"])

    others = [c for c in docs.columns if c != "text"]
    scored = docs.select(F.struct(*others).alias("own"), score("text").alias("found")).select(
        F.monotonically_increasing_id().alias("id"), "own", "found.*").checkpoint()
    rare = scored.select("id", F.explode("rare").alias("word")).join(words, "word").groupBy("id").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    joined = scored.drop("rare").join(rare, "id", "left")
    base = F.col("common") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(log10(tokens + kinds + 1))
    return joined.select(
        "own.*", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, one seventh of which the models have not learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
