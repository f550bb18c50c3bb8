"""Quality rules from word counts and from how tokenizers cope with a text.

A public vocabulary needs few tokens for ordinary prose of the languages it
was made for.  Junk, broken encodings and symbol noise take more tokens per
character, fall back to single bytes, or use very few or very many different
tokens.  What is ordinary differs between languages, so for each language a
band around the median of all its documents is accepted, and documents outside
a band are rejected.
"""

from __future__ import annotations

import base64
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.linear import Memo
from vitrina.llm.text import utf8
from vitrina.operators.joins import balanced_join
from vitrina.session import checkpoint_root, read_table

PIECES = "piece_bpe_32k.model"  # falls back to bytes
RANKS = "byte_bpe_multi_50k.tiktoken"  # made for many languages
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = b" \t\n\x0b\x0c\r"
LATER_BYTES = bytes(range(128, 192))  # of a character in UTF-8, after its first
SYMBOLS = b"#*$%&|<>"
MEASURES = ("chars_per_token", "chars_per_piece", "byte_share", "entropy")
#: How far from the median a measure may be: in typical deviations, and at least this much.
DEVIATIONS = 5.0
LEAST_WIDTH = {"chars_per_token": 0.3, "chars_per_piece": 0.3, "byte_share": 0.05, "entropy": 2.0}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three words which the text has twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    often = np.fromiter((counts[run] > 1 for run in runs), bool, len(runs))
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i:i + len(runs)] |= often
    return int(inside.sum())


def plain_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACE + LATER_BYTES)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


class Tokenizers:
    """Two public vocabularies, applied word by word so that a word is encoded once."""

    def __init__(self, folder: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.words = Memo(self.encode)

    def encode(self, word: bytes) -> tuple[bytes, int]:
        """The pieces of a word, packed, and the number of its byte-level tokens."""
        text = word.decode()
        return np.array(self.pieces.encode(text), np.uint16).tobytes(), len(self.ranks.encode_ordinary(" " + text))

    def measure(self, words: list[bytes], chars: int) -> tuple[float | None, ...]:
        """The values of ``MEASURES``; nulls for a text without words."""
        if not words:
            return (None,) * len(MEASURES)
        packed, tokens = zip(*map(self.words.__getitem__, words))
        pieces = np.frombuffer(b"".join(packed), np.uint16)
        share = np.unique(pieces, return_counts=True)[1] / len(pieces)
        return (chars / sum(tokens), chars / len(pieces), float(self.is_byte[pieces].mean()),
                float(-(share * np.log2(share)).sum()))


_loaded: dict[str, Tokenizers] = {}


def text_measures(text: Column | str, tokenizers: str) -> Column:
    """A struct of ``COUNTS`` and ``MEASURES``; ``tokenizers`` is a folder that every worker can read."""
    fields = [(c, "long", pa.int64()) for c in COUNTS] + [(m, "double", pa.float64()) for m in MEASURES]

    @F.arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind, _ in fields)}>")
    def run(texts: pa.Array) -> pa.Array:
        if tokenizers not in _loaded:
            _loaded[tokenizers] = Tokenizers(tokenizers)
        rows = []
        for text in utf8(texts):
            words = text.split()
            counts = plain_counts(text, words)
            rows.append(counts + _loaded[tokenizers].measure(words, counts[1]))
        columns = zip(*rows) if rows else [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, f[2]) for c, f in zip(columns, fields)], [f[0] for f in fields])

    return run(text)


def language_bands(measured: DataFrame) -> DataFrame:
    """For each ``lang``, the lowest and highest accepted value of every measure, from all its documents.

    Medians are taken of values rounded to thousandths.  Few of those differ,
    so a median's buffer stays small however many documents a language has.
    """
    measured = measured.select("lang", *[F.round(m, 3).alias(m) for m in MEASURES])
    middle = measured.groupBy("lang").agg(*[F.median(m).alias(f"mid_{m}") for m in MEASURES])
    apart = balanced_join(measured, middle, ["lang"], ["lang"])
    spread = apart.groupBy("lang").agg(
        *[F.first(f"mid_{m}").alias(f"mid_{m}") for m in MEASURES],
        *[(1.4826 * F.median(F.abs(F.col(m) - F.col(f"mid_{m}")))).alias(f"dev_{m}") for m in MEASURES])
    width = {m: F.greatest(DEVIATIONS * F.col(f"dev_{m}"), F.lit(LEAST_WIDTH[m])) for m in MEASURES}
    return spread.select("lang", *[(F.col(f"mid_{m}") - width[m]).alias(f"low_{m}") for m in MEASURES],
                         *[(F.col(f"mid_{m}") + width[m]).alias(f"high_{m}") for m in MEASURES])


def judge_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Counts, measures, ``base_failed`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed``: under 50 words, or more than half of the words in repeated
    runs of three.  ``kept``: neither that nor outside a band of its language.
    ``outside`` names the first measure that is.  The folder of ``tokenizers``
    defaults to the environment variable ``TOKENIZER_DIR``.  Null texts count
    as empty; null is a language of its own.
    """
    checkpoint_root(docs.sparkSession)
    found = text_measures("text", tokenizers or os.environ["TOKENIZER_DIR"])
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), found.alias("found")).select(
        "doc_id", "lang", "found.*").checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    judged = balanced_join(measured, language_bands(measured.where(~failed)), ["lang"], ["lang"], "left")
    outside = F.coalesce(*[F.when(~F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")), m) for m in MEASURES])
    return judged.select("doc_id", *COUNTS, "base_failed", (~failed & outside.isNull()).alias("kept"), *MEASURES,
                         outside.alias("outside"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge_documents(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
