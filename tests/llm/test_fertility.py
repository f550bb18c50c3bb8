import random
import re

from vitrina.llm import fertility

SPACE = " \t\n\x0b\x0c\r"


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside))


def test_counts_match_brute_force_and_junk_is_outside_its_band(spark):
    """Made-up prose, the same with symbols after each word, repeated text, and odd texts."""
    rnd = random.Random(4)
    words = "the people of this town have often walked along river and looked at old houses with great interest".split()
    prose = [" ".join(rnd.choices(words, k=90)) + "\nthe end\nthe end" for _ in range(60)]
    junk = [text.replace(" ", "%$# ") for text in prose[:5]]
    odd = [None, "", " \n\n", "été\xa0là über", "again and again " * 40, "a b c a b c", "x " * 3, "| # <\n| # <", "é" * 5000]
    rows = [(i, t, "en" if i % 7 else None, "x") for i, t in enumerate(prose + junk + odd)] + [(0, "twice", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    got = fertility.judge_documents(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.n_words == 1 and r.doc_id == 0:
            continue
        text = rows[r.doc_id][1]
        counts = slow_counts(text)
        assert tuple(r[c] for c in fertility.COUNTS) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)
        if r.doc_id < len(prose):
            assert r.kept
        elif r.doc_id < len(prose + junk) and rows[r.doc_id][2]:
            assert not r.kept and r.outside
    assert fertility.judge_documents(docs.limit(0)).collect() == []
