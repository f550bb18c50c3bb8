from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np

from vitrina.llm import language_model as lm

TRAIN = ["The cat sat on the mat", "the cat sat", "a dog\tsat on THE log", "", None, "the cat the cat the end é", "cat"]
TESTS = TRAIN + ["zebra cat", "the catalogue", "ü", "the  cat\n", "sat " * 300]


def slow_ppm(train, text, order=lm.ORDER):
    """Partial matching with method C and exclusion, symbol by symbol."""
    seen = defaultdict(Counter)
    for t in train:
        symbols = [0] * order + [b + 1 for b in t] + [0]
        for i in range(order, len(symbols)):
            for length in range(order + 1):
                seen[tuple(symbols[i - length:i])][symbols[i]] += 1
    symbols, result = [0] * order + [b + 1 for b in text] + [0], 0.0
    for i in range(order, len(symbols)):
        excluded = set()
        for length in range(order, -1, -1):
            left = {s: c for s, c in seen[tuple(symbols[i - length:i])].items() if s not in excluded}
            total = sum(left.values()) + len(left)
            if symbols[i] in left:
                result += log10(left[symbols[i]] / total)
                break
            if left:
                result += log10(len(left) / total)
            excluded |= set(left)
        else:
            result -= log10(lm.SYMBOLS - len(excluded))
    return result


def plain(text):
    return b" ".join((text or "").encode().lower().split())


def test_scores_match_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TESTS)] + [(0, "cat", "x")], "doc_id long, text string, score2 string")
    training = spark.createDataFrame([(t,) for t in TRAIN], "text string")
    counts = Counter(w for t in TRAIN for w in plain(t).split() + [b""])
    tokens, kinds = sum(counts.values()), len(counts)
    for frequent in (3, 1000):
        rows = lm.score_texts(docs.repartition(3), training, frequent=frequent).collect()
        assert len(rows) == len(TESTS) + 1
        for r in rows:
            if r.doc_id == 0 and r.n_tokens == 2:
                continue
            words = plain(TESTS[r.doc_id]).split() + [b""]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), tokens)
            assert isclose(r.base_score, sum(log10((counts[w] + 1) / (tokens + kinds + 1)) for w in words), rel_tol=1e-9)
            assert isclose(r.score, slow_ppm(map(plain, TRAIN), plain(TESTS[r.doc_id])), rel_tol=1e-9)


def test_long_texts_are_scored_in_pieces(monkeypatch):
    whole = np.concatenate([lm.runs(p) for p in lm.pieces(b"some longer text than a piece")])
    monkeypatch.setattr(lm, "PIECE", 7)
    assert (np.concatenate([lm.runs(p) for p in lm.pieces(b"some longer text than a piece")]) == whole).all()


def test_rare_runs_count_however_few_a_task_holds(spark):
    docs = spark.createDataFrame(list(enumerate(TESTS)), "doc_id long, text string")
    training = spark.createDataFrame([(t,) for t in TRAIN], "text string")
    for r in lm.score_texts(docs, training, 20).collect():
        assert isclose(r.score, slow_ppm(map(plain, TRAIN), plain(TESTS[r.doc_id])), rel_tol=1e-9)


def test_endings_are_scored_whole_in_several_tries(spark, monkeypatch):
    docs = spark.createDataFrame([(t,) for t in TESTS], "text string")
    whole = {r.run: r.log for r in lm.run_probabilities(docs, docs).collect()}
    monkeypatch.setattr(lm, "FLUSH", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert {r.run: r.log for r in lm.run_probabilities(docs, docs).collect()} == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_the_trie_is_a_distribution():
    keys, counts = np.unique(np.concatenate([lm.runs(p) for t in TRAIN for p in lm.pieces(plain(t))]), return_counts=True)
    trie = lm.build_trie(keys, counts, lm.shorten(keys, counts, 1))
    for text in (b"he ca", b"zhe c", b"xyzat", b"xyzzy"):
        context = np.uint64(0)
        for byte in text:
            context = (context << np.uint64(lm.BITS)) | np.uint64(byte + 1)
        every = (context << np.uint64(lm.BITS)) | np.arange(lm.SYMBOLS, dtype=np.uint64)
        assert isclose((10.0 ** trie.log_probability(every)).sum(), 1, rel_tol=1e-9)


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = lm.score_texts(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert isclose(row.score, -3 * log10(lm.SYMBOLS))
    assert lm.score_texts(docs.limit(0), docs).collect() == []
