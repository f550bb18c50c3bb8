import random
import re

from vitrina.llm import decontamination as d


def split(text):
    """Words found with an expression of its own; a Chinese character is a word."""
    return re.findall("[\u4e00-\u9fff]|[^\\W_\u4e00-\u9fff]+", (text or "").lower())


def runs(words, width):
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_items_match_brute_force(spark):
    """Made-up items planted whole, in part, in other case and punctuation, and at both ends of long texts."""
    rnd = random.Random(1)
    word = lambda: f"w{rnd.randrange(5000)}"
    items = [(i, " ".join(word() for _ in range(rnd.randrange(8, 60)))) for i in range(40)]
    items += [(40, "two words"), (41, ""), (42, None), (None, "an item without an id of its own")]
    rows = []
    for i, text in items[:40]:
        words = text.split()
        cut = words[:rnd.randrange(len(words) // 2, len(words) + 1)]
        around = [word() for _ in range(rnd.choice([0, 50, 20_000]))]
        rows.append((i, " ".join(around + [w.upper() + "," for w in cut] + around[:30])))
    items += [(50, "四字短语"), (51, "word"), (52, "今天 天气很好，我们去公园散步")]
    rows += [(90, "Two words!"), (91, "here are two words, w1"), (94, "two other words"), (95, "昨天和今天天气很好我们去公园散步吧"),
             (96, "这是四字短语吗"), (97, "这是四字的短语"), (98, "a word " + "w " * 9000), (92, None), (93, ""), (None, items[0][1]), (0, "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for doc_id, text in rows:
        for item_id, item in items:
            width = min(5, len(split(item)))
            whole = runs(split(item), width) if width else set()
            if item_id is not None and whole and len(whole & runs(split(text), width)) >= 0.8 * len(whole) - 1e-9:
                expected.add((doc_id, item_id))
    assert {(90, 40), (91, 40), (95, 52), (96, 50), (98, 51)} <= expected
    assert len(expected) > 10
    # Repeated rows on both sides change nothing.
    for some, items_table in ((docs.repartition(3), benchmark), (docs.union(docs), benchmark.union(benchmark))):
        got = d.find_items(some, items_table).collect()
        assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    found = {i for i, _ in expected}
    assert sorted((r.doc_id, r.text) for r in kept.where("text is not null").collect()) == sorted(
        r for r in rows if r[1] is not None and (r[0] not in found or r[1] == "again"))


def test_signatures_meet_every_text_with_enough_of_an_item():
    """Even if all that may be missing is taken from the signature, the rest of it is still large enough."""
    for size in range(1, 400):
        whole = {b"%d" % i for i in range(size)}
        kept, least = d.signature(whole, 0.8)
        missing = max(m for m in range(size + 1) if (size - m) / size >= 0.8 - 1e-9)
        assert 1 <= least == len(kept) - missing and set(kept) <= whole


def test_copies_of_a_text_are_found_one_by_one_and_dropped_together(spark):
    """Made-up texts: one item stands in many equal documents."""
    rows = [(i, "before one two three four five six after", 7) for i in range(500)] + [(900, "one two three", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id int").repartition(5)
    benchmark = spark.createDataFrame([("a", "One, two, three, four, five, six")], "item_id string, text string")
    got = d.find_items(docs, benchmark).collect()
    assert sorted(r.doc_id for r in got) == list(range(500)) and {r.containment for r in got} == {1.0}
    assert [tuple(r) for r in d.drop_contaminated(docs, benchmark).collect()] == [rows[-1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert d.find_items(docs, nothing).collect() == []
    assert d.drop_contaminated(docs, nothing).count() == 1
