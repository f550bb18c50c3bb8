import random

from vitrina.llm import quality


def texts(n, seed):
    """Made-up prose, and junk in which every word ends in symbols."""
    rnd = random.Random(seed)
    words = [f"{a}{b}" for a in ("re", "in", "ta", "mo") for b in ("st", "ner", "lo", "king", "ed")]
    for i in range(n):
        text = " ".join(rnd.choices(words, k=rnd.randrange(20, 80))) + "."
        yield (text.replace(" ", "$$ "), 0) if i % 4 == 0 else (text, 1)


def test_unseen_documents_are_told_apart_with_few_labels(spark):
    schema = "doc_id long, text string, source string, lang string, score string"
    rows = [(i, text, f"s{i % 3}", "en", "x") for i, (text, _) in enumerate(texts(400, 1))]
    truth = {i: good for i, (_, good) in enumerate(texts(400, 1))}
    labels = spark.createDataFrame([(i, truth[i]) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, quality int")
    odd = [(1000, None, None, None, "x"), (1001, "", "s1", "en", "x"), (None, "re st", None, "en", "x"),
           (1002, "inlo " * 50_000, "s1", "en", "x")]
    docs = spark.createDataFrame(rows + odd, schema)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    kept = {r.doc_id for r in kept.collect()}
    assert sum((i in kept) == bool(good) for i, good in truth.items()) >= 390
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, labels).collect()}
    assert len(scores) == len(rows + odd) and all(0 <= p <= 1 for p in scores.values())
    assert {i for i, p in scores.items() if p >= 0.5} == kept


def test_without_labels_everything_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good_documents(docs, labels).count() == 1
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0
