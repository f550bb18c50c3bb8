import random

import pytest

from vitrina.llm import toxicity

NASTY = ("grumbleknock", "snorfle", "wretchbag")


def texts(n, seed):
    """Made-up documents; every third has one sentence with an invented insult."""
    rnd = random.Random(seed)
    words = [f"word{i}" for i in range(400)]
    for i in range(n):
        sentences = [" ".join(rnd.choices(words, k=8)) + "." for _ in range(rnd.randrange(1, 12))]
        if i % 3 == 0:
            place = rnd.randrange(len(sentences))
            sentences[place] = f"You {rnd.choice(words)} {rnd.choice(NASTY)}!"
        yield " ".join(sentences), int(i % 3 == 0)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts(400, 1))]
    # Labels without a document, a label or an id, and a repeated one, change nothing.
    labels = [(i, t) for i, _, t in rows] + [(9999, 1), (None, 1), (3, None), (0, 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    return toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_unseen_documents_are_told_apart_and_the_sentence_is_found(spark, model):
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts(150, 2))]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((got[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert right >= 145
    assert all(any(w in got[i].worst_sentence for w in NASTY) for i, _, toxic in rows if toxic and got[i].score >= 0.5)


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, " \n.!"), (4, "a snorfle " * 50_000), (None, "word1"), (4, "word1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.score == 0 and r.worst_sentence is None for r in got if r.doc_id in (1, 2, 3))


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    untrained = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, untrained).first().score < 0.5
    assert toxicity.score_toxicity(docs.limit(0), untrained).collect() == []
