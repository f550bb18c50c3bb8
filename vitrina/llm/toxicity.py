"""Toxic documents and the sentences that make them so.

Labels exist for whole documents, but toxicity sits in single sentences.  That
is multiple-instance learning: each sentence gets a probability from its words,
and a document is toxic if any of its sentences is, so the two are tied by a
noisy-or, ``p(document) = 1 - product(1 - p(sentence))``.  Fitting the sentence
weights to document labels through that formula teaches the model which
sentences are to blame.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.linear import FEATURES, Adam, Memo, feature, flat, one_label, sample, sigmoid
from vitrina.llm.text import utf8
from vitrina.session import read_table

TOXIC_ROWS, OTHER_ROWS = 1500, 4500  # labelled documents that a model is fitted on
LEAST_DOCUMENTS = 4
SENTENCE = re.compile(r"[^.!?\n]*[^.!?\s][^.!?\n]*[.!?]*")
WORD = re.compile(r"\w+")


def _features(word: str) -> tuple[int, ...]:
    """The word itself and how it begins, which holds for its other forms too."""
    return tuple(feature(name.encode()) for name in (word, "^" + word[:4], "^" + word[:5]))


@dataclass
class ToxicityModel:
    """Weights of hashed word features; the last one is the bias."""

    weights: np.ndarray

    def sentences(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Start and end of each sentence, and its probability to be toxic."""
        known = self.__dict__.get("known")
        if known is None:
            known = self.known = Memo(lambda word: float(self.weights[list(_features(word))].sum()))
        spans, scores = [], []
        for match in SENTENCE.finditer(text):
            spans.append(match.span())
            scores.append(sum(map(known.__getitem__, set(WORD.findall(match[0].lower())))))
        return spans, sigmoid(np.array(scores) + self.weights[-1])


def _bags(text: str) -> tuple[list[int], list[int]]:
    """The features of all sentences in turn, and how many each sentence has."""
    found = [[i for word in set(WORD.findall(s.lower())) for i in _features(word)] for s in SENTENCE.findall(text)]
    return [i for bag in found for i in bag], [len(bag) for bag in found]


def fit_noisy_or(bags: list[np.ndarray], sizes: list[np.ndarray], labels: np.ndarray, steps: int = 160,
                 rate: float = 0.1, evidence: float = 0.3) -> np.ndarray:
    """Sentence weights that make the noisy-or of each document fit its label.

    The rarer class counts for more.  A feature gets a weight only if it
    occurs in ``LEAST_DOCUMENTS`` or more and if about ``evidence`` toxic
    documents in sum ask for it; without that, the rare words of a toxic
    document would be learned in place of its toxic ones.
    """
    column = flat(bags)[0].astype(np.int64)
    counts, document = flat(sizes)
    sentence = np.repeat(np.arange(len(counts)), counts.astype(np.int64))
    documents = np.zeros(FEATURES)
    for bag in bags:
        documents[np.unique(bag.astype(np.int64))] += 1
    share = np.where(labels > 0, np.sqrt((labels == 0).sum() / max(1, (labels > 0).sum())), 1.0)
    share = share / (share.sum() or 1)
    weights, descend, toll = np.zeros(FEATURES + 1), Adam(FEATURES + 1, rate), evidence * share.max(initial=0)
    weights[-1] = -5.0
    for _ in range(steps if len(labels) else 0):
        p = sigmoid(np.bincount(sentence, weights[column], len(counts)) + weights[-1])
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labels)))
        blame = (share * np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0))[document] * p
        gradient, own = np.bincount(column, blame[sentence], FEATURES), weights[:-1]
        asked = np.sign(gradient) * np.maximum(np.abs(gradient) - toll, 0)
        gradient = np.where(own != 0, gradient + toll * np.sign(own), asked) * (documents >= LEAST_DOCUMENTS)
        weights += descend(np.append(gradient, blame.sum()))
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS,
                   other_rows: int = OTHER_ROWS) -> ToxicityModel:
    """Fit a model on at most ``toxic_rows`` toxic and ``other_rows`` other documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Without labelled documents every sentence scores the same low value.
    """

    @F.arrow_udf("struct<bags: array<int>, sizes: array<int>>")
    def bags(texts: pa.Array) -> pa.Array:
        found = [_bags(text.decode()) for text in utf8(texts)]
        return pa.array([{"bags": b, "sizes": s} for b, s in found], pa.struct(
            {"bags": pa.list_(pa.int32()), "sizes": pa.list_(pa.int32())}))

    known = one_label(labels, "toxic")
    chosen = sample(known.where("label = 1"), toxic_rows).union(sample(known.where("label = 0"), other_rows))
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", bags("text").alias("x"))
    table = table.select("label", "x.bags", "x.sizes").toArrow()
    arrays = [[np.asarray(v.values) for v in table.column(name)] for name in ("bags", "sizes")]
    return ToxicityModel(fit_noisy_or(*arrays, table.column("label").to_numpy()).astype(np.float32))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """A struct with the document's ``score`` and its worst sentence.

    ``sentences`` counts the sentences that alone are more likely toxic than
    not; ``worst_start`` and ``worst_end`` are the place of the most toxic
    sentence in the text, in characters.  A text without words (or null)
    scores 0 and has no worst sentence.
    """

    @F.arrow_udf("struct<score: double, sentences: int, worst_start: int, worst_end: int>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            spans, p = model.sentences(text.decode())
            start, end = spans[int(p.argmax())] if spans else (None, None)
            rows.append((float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())), int((p >= 0.5).sum()), start, end))
        columns = [list(c) for c in zip(*rows)] or [[]] * 4
        kinds = (pa.float64(), pa.int32(), pa.int32(), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["score", "sentences", "worst_start", "worst_end"])

    return run(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, the parts of :func:`toxicity` and the ``worst_sentence`` itself, for every row of ``docs``."""
    scored = docs.select("doc_id", "text", toxicity("text", model).alias("found"))
    sentence = F.substring("text", F.col("found.worst_start") + 1, F.col("found.worst_end") - F.col("found.worst_start"))
    return scored.select("doc_id", "found.*", sentence.alias("worst_sentence"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never sees the labels of one fifth of them.

    Documents whose id has a CRC-32 divisible by five are ``held_out``: their
    labels take no part in the training, so they can test it.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences", "worst_start", "worst_end", "worst_sentence")
