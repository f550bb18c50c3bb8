import random

import numpy as np
import pytest

from vitrina.llm import repeats


def by_hand(texts, width):
    """Every window of every text looked up in a dictionary."""
    words = [(t or "").encode().split() for t in texts]
    seen = {}
    for text in words:
        for i in range(len(text) - width + 1):
            window = tuple(text[i:i + width])
            seen[window] = seen.get(window, 0) + 1
    found = []
    for text in words:
        gone = set()
        for i in range(len(text) - width + 1):
            if seen[tuple(text[i:i + width])] > 1:
                gone.update(range(i, i + width))
        found.append((len(text), len(gone), b" ".join(w for i, w in enumerate(text) if i not in gone).decode()))
    return found


@pytest.mark.parametrize("width,shortest", [(35, 9), (7, 2), (3, 9), (1, 1)])
def test_all_texts_match_a_dictionary_of_windows(spark, width, shortest):
    """Made-up texts of few different words, with shared passages, copies, and one word repeated very often."""
    rnd = random.Random(width)
    vocabulary = [f"w{i}" for i in range(3 * width + 40)] + ["é", "字字", "W1"]
    prose = lambda n: rnd.choices(vocabulary, k=n)
    shared = [prose(width + rnd.randrange(-1, 20)) for _ in range(6)]
    texts = [" ".join(prose(rnd.randrange(60)) + rnd.choice(shared) + prose(rnd.randrange(60))) for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[1].replace(" ", "\n\t", 3), " ".join(shared[0] * 3), "so " * 3000, " ".join(prose(width)), "", None, " \n", "a\u00a0b"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, texts[5], 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long").repartition(5)
    expected = sorted(((r[0], *x) for r, x in zip(rows, by_hand([r[1] for r in rows], width))), key=str)
    assert sorted(map(tuple, repeats.remove_repeats(docs, width, shortest).collect()), key=str) == expected
    assert sum(r[2] for r in expected) > 100


def test_no_document_or_no_repeat(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == [(1, 3, 0, "a b c"), (2, 0, 0, "")]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_first_least_names_the_first_of_the_smallest():
    values = np.array([3, 1, 1, 2, 0, 5, 0, 0], np.uint64)
    for reach in range(1, 9):
        expected = [i + int(values[i:i + reach].argmin()) for i in range(len(values) - reach + 1)]
        assert repeats.first_least(values, reach).tolist() == expected
