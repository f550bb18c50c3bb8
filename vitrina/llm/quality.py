"""Document quality by co-training two classifiers.

Labels are few and unlabelled documents many.  Each document is seen in two
views: its content (the words, how they are written, how often they repeat)
and the data about its page (source, language, length, layout).  Each view has
a classifier of its own.  In each of several rounds both classifiers score all
unlabelled documents, and each labels those it is surest of for the other one to
learn from (Blum and Mitchell, 1998).  At the end both scores are calibrated
together on labelled documents that neither has learned from, and every document
gets the combined score.

The features of all documents are written once, as numbers, so that a round reads
no text.  Only a bounded sample of labelled documents and the documents chosen in
the rounds reach the driver, where the classifiers are fitted.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from math import log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.linear import Memo, feature, fit_logistic, one_label, sample, sigmoid
from vitrina.llm.tables import beside_texts, stored
from vitrina.llm.text import utf8
from vitrina.session import read_table

LABELLED_ROWS = 4000  # most labelled documents that a model is fitted on
ROUNDS = 5
ADDED_ROWS = 100  # of each class that a view labels for the other in a round
SURE = 0.95
REPEATED = re.compile(rb"(.)\1+")
LETTERS = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b for b in range(256))
MARKS = bytes(b for b in range(128) if not (chr(b).isalnum() or chr(b).isspace()))


def _word(word: bytes) -> tuple[int, int]:
    """A word and its shape, where runs of capitals, small letters and digits are one character each."""
    return feature(b"w" + word), feature(b"s" + REPEATED.sub(rb"\1", word.translate(LETTERS)))


def _level(share: float) -> bytes:
    """A share or ratio as one of few steps."""
    return b"%d" % round(2 * log2(share + 2**-8))


def content_view(text: bytes, words: Memo) -> tuple[np.ndarray, np.ndarray, float]:
    """What the text says: words, their shapes, and how much they repeat.

    Returns columns, how often each occurs, and what to divide that by; the
    columns of the last kind occur 0 times and count as one.
    """
    counts = Counter(text.split())
    total = counts.total() or 1
    often = np.fromiter(counts.values(), np.int64, len(counts))
    columns, place = np.unique(np.array([i for word in counts for i in words[word]], np.int32), return_inverse=True)
    found = np.bincount(place, np.repeat(often, 2), len(columns)).astype(np.int32)
    most = int(often.max()) if counts else 0
    extra = [feature(b"distinct" + _level(len(counts) / total)), feature(b"often" + _level(most / total))]
    return np.append(columns, extra).astype(np.int32), np.append(found, [0, 0]).astype(np.int32), float(np.sqrt(often @ often)) or 1.0


def page_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Columns of the page's data: source, language, length and layout."""
    size = len(text) or 1
    capitals = size - len(text.translate(None, bytes(range(65, 91))))
    names = [
        b"source" + str(source).encode(), b"lang" + str(lang).encode(), b"bytes%d" % len(text).bit_length(),
        b"lines" + _level(text.count(b"\n") / size), b"capitals" + _level(capitals / size),
        b"marks" + _level((size - len(text.translate(None, MARKS))) / size),
        b"bars" + _level(text.count(b"|") / size), b"stops" + _level(text.count(b".") / size),
    ]
    return np.array([feature(n) for n in names], np.int32)


VIEWS = "struct<columns: array<int>, counts: array<int>, norm: double, page: array<int>>"


def _views(text: Column | str, source: Column | str, lang: Column | str) -> Column:
    """Both views of a document."""

    @F.arrow_udf(VIEWS)
    def run(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        words, rows = Memo(_word), []
        for text, source, lang in zip(utf8(texts), sources.to_pylist(), langs.to_pylist()):
            rows.append((*content_view(text, words), page_view(text, source, lang)))
        kinds = (pa.list_(pa.int32()), pa.list_(pa.int32()), pa.float64(), pa.list_(pa.int32()))
        names = ("columns", "counts", "norm", "page")
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return run(text, source, lang)


@dataclass
class QualityModel:
    """Weights of both views, and how their scores combine: two factors and a constant."""

    content: np.ndarray
    page: np.ndarray
    blend: np.ndarray

    def score(self, views: pa.StructArray) -> np.ndarray:
        """The probability of good quality for each row of views."""
        z = np.stack([*margins(views, self.content, self.page), np.ones(len(views))], axis=1)
        return sigmoid(z @ self.blend)


def _rows(views: pa.StructArray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For either view the columns, values and row numbers of all entries."""
    columns, counts, norm, page = (views.field(c) for c in ("columns", "counts", "norm", "page"))
    found = []
    for own in (columns, page):
        row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
        found.append((own.flatten().to_numpy(zero_copy_only=False), np.ones(len(row)), row))
    often, row = counts.flatten().to_numpy(zero_copy_only=False), found[0][2]
    found[0] = found[0][0], np.where(often, often / norm.to_numpy(zero_copy_only=False)[row], 1.0), row
    return found


def margins(views: pa.StructArray, *weights: np.ndarray) -> list[np.ndarray]:
    """What each classifier makes of its view, row by row; above 0 is good."""
    return [np.bincount(row, w[column] * value, len(views)) + w[-1] for w, (column, value, row) in zip(weights, _rows(views))]


def _surest(documents: DataFrame, weights: list[np.ndarray], taught: list[dict], added: int) -> list[tuple]:
    """``doc_id``, the view to teach and the label of the documents that either classifier is surest of."""

    @F.arrow_udf("struct<a: double, b: double>")
    def run(views: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(m) for m in margins(views, *weights)], ["a", "b"])

    scores = documents.select("doc_id", run(F.struct("columns", "counts", "norm", "page")).alias("z")).select("doc_id", "z.*")
    # Copies have equal scores; one of each is enough.
    scores = stored(scores.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id")), "scores")
    least, chosen = log(SURE / (1 - SURE)), []
    for view, score in ((1, "a"), (0, "b")):
        for label, sure in ((1, F.col(score)), (0, -F.col(score))):
            own = scores.where((sure >= least) & ~F.col("doc_id").isin([*taught[view]])).orderBy(sure.desc(), "doc_id").limit(added)
            chosen.append(own.select("doc_id", F.lit(view), F.lit(label)))
    return [tuple(r) for r in reduce(DataFrame.union, chosen).collect()]  # at most four times ``added``


def train_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, rounds: int = ROUNDS,
                  added: int = ADDED_ROWS) -> QualityModel:
    """Fit a model on at most ``labelled_rows`` labelled and all unlabelled documents.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality``.  One labelled document in five is kept for the
    calibration.  Without labels every document scores 0.5.
    """
    return _train(_seen(docs, labels), labelled_rows, rounds, added)


def _seen(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` (or null) and both views of every document, stored."""
    known = beside_texts(stored(one_label(labels, "quality"), "labels"), F.lit(24))
    docs = docs.select("doc_id", "text", "source", "lang")
    seen = docs.join(known, "doc_id", "left").select("doc_id", "label", _views("text", "source", "lang").alias("x"))
    return stored(seen.select("doc_id", "label", "x.*"), "views")


def _train(seen: DataFrame, labelled_rows: int = LABELLED_ROWS, rounds: int = ROUNDS, added: int = ADDED_ROWS) -> QualityModel:
    """Fit a model on a result of :func:`_seen`."""
    rest = seen.where("label is null and doc_id is not null")

    def fetch(rows: DataFrame) -> tuple[list, list, pa.StructArray]:
        table = rows.orderBy("doc_id", "norm").toArrow().combine_chunks()
        views = [table.column(c).combine_chunks() for c in ("columns", "counts", "norm", "page")]
        return table.column("doc_id").to_pylist(), table.column("label").to_pylist(), pa.StructArray.from_arrays(
            views, ["columns", "counts", "norm", "page"])

    def entries(views: pa.StructArray) -> list[list[tuple]]:
        """For either view the columns and values of each row."""
        found = []
        for column, value, row in _rows(views):
            cuts = np.searchsorted(row, np.arange(1, len(views)))
            found.append(list(zip(np.split(column, cuts), np.split(value, cuts))) if len(views) else [])
        return found

    chosen = sample(seen.where("label is not null").select("doc_id").distinct(), labelled_rows)
    _, truth, views = fetch(seen.join(F.broadcast(chosen), "doc_id"))
    truth, place = np.array(truth, float), np.arange(len(truth))
    lessons = [[(*row, y) for row, y, i in zip(own, truth, place) if i % 5] for own in entries(views)]
    taught = [{}, {}]
    for turn in range(rounds + 1):
        weights = [fit_logistic([r[0] for r in own], [r[1] for r in own], np.array([r[2] for r in own])).astype(np.float32)
                   for own in lessons]
        found = _surest(rest, weights, taught, added) if turn < rounds and len(truth) else []
        if not found:
            break
        for doc_id, view, label in found:
            taught[view][doc_id] = label
        ids, _, fresh = fetch(rest.where(F.col("doc_id").isin([*{f[0] for f in found}])))
        new = {(doc_id, view) for doc_id, view, _ in found}
        for view, own in enumerate(entries(fresh)):
            lessons[view] += [(*row, float(taught[view][i])) for i, row in zip(ids, own) if (i, view) in new]
    tests = np.stack(margins(views, *weights), axis=1)[::5]
    blend = fit_logistic([np.arange(2)] * len(tests), list(tests), truth[::5], size=2, steps=500, rate=0.05, shrink=1e-2)
    return QualityModel(*weights, blend)


def quality(text: Column | str, source: Column | str, lang: Column | str, model: QualityModel) -> Column:
    """The probability that a document is of good quality.  Null texts count as empty."""

    return _score(_views(text, source, lang), model)


def _score(views: Column, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def run(views: pa.Array) -> pa.Array:
        return pa.array(model.score(views), pa.float64())

    return run(views)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from a model fitted on the same documents."""
    seen = _seen(docs, labels)
    return seen.select("doc_id", _score(F.struct("columns", "counts", "norm", "page"), _train(seen)).alias("score"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their own columns."""
    score = quality("text", "source", "lang", train_quality(docs, labels))
    return docs.where(score >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is worth keeping."""
    scored = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
