import math
import random
import re

import numpy as np

from vitrina.llm import search as s

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def by_hand(docs, items, top):
    """Every document scored for every item."""
    texts = [(i, words(t)) for i, t in docs]
    texts = [(i, t) for i, t in texts if t]
    n, length = len(texts), sum(len(t) for _, t in texts)
    found = []
    for item_id in {i for i, _ in items}:
        wanted = {w for i, t in items if i == item_id for w in words(t)}
        df = {w: sum(w in t for _, t in texts) for w in wanted}
        scores = []
        for doc_id, text in texts:
            m = 10 + 90 * len(text) * n // length
            total = 0
            for w in wanted:
                tf = text.count(w)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                total += weight * (10**9 * tf // (1000 * tf + 8 * m))
            if total > 0:
                scores.append((-total, doc_id))
        found += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


def test_results_match_scoring_everything(spark, monkeypatch):
    """Made-up texts with frequent and rare words, ties, long texts, other scripts and words that run into symbols."""
    monkeypatch.setattr(s, "BLOCK_ROWS", 40)
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "字字", "Ab1"]
    text = lambda n: " ".join(rnd.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(rnd.choice([3, 20, 80, 400]))) for i in range(500)]
    docs += [(500 + i, docs[i][1]) for i in range(30)] + [(600, "w1 " * 9000), (601, None), (602, ""), (603, "?!"), (604, "W399,w398-É_x")]
    items = [(i, text(rnd.randrange(1, 40))) for i in range(25)] + [
        (30, "w399 w398"), (31, "nowhere"), (32, None), (33, ""), (34, "w7 w7 W7"), (35, "É"), (35, "ab1"), (35, "ab1")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    expected = by_hand(docs, items, 10)
    assert sorted(map(tuple, s.search(table, queries).collect()), key=str) == expected
    monkeypatch.setattr(s, "QUERY_BYTES", 300)
    assert sorted(map(tuple, s.search(table, queries, 3).collect()), key=str) == by_hand(docs, items, 3)


def test_bounds_are_never_below_scores_and_exclude_most(spark):
    """Made-up texts; the bounds must leave out most documents that score less than the best."""
    rnd = random.Random(5)
    texts = [" ".join(f"w{min(int(rnd.expovariate(0.01)), 2000)}" for _ in range(200)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "key long, text string").coalesce(1)
    queries = s.Queries([set(s.terms(t.encode()[:150])) for t in texts[:20]], len(texts), 200 * len(texts))
    queries.weigh(s._found_in(docs, queries.numbers))
    for row in s._signatures(docs).collect():
        bounds = np.array([*queries.bounds(np.array(row.lengths), row.bits, bytes(row.slices))])
        exact = np.array([queries.scores(texts[k].encode(), range(20)) for k in row["keys"]]).T
        assert (bounds >= exact).all() and np.median(bounds / np.maximum(exact, 1)) < 1.2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert s.search(docs.limit(0), items).collect() == []
    assert s.search(docs, items.limit(0)).collect() == []
    assert s.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
