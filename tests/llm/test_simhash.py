import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrina.llm import simhash
from vitrina.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, radius=2):
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return [(i, f"{p:016x}", smallest.get(g)) for (i, _), p, g in zip(rows, prints, group)]


def sample_rows():
    """Made-up texts: copies, near copies, short, blank, null and very long ones, repeated and null ids."""
    rnd = random.Random(5)
    base = [[f"w{rnd.randrange(900)}" for _ in range(300)] for _ in range(12)]
    rows = [(i, " ".join(b)) for i, b in enumerate(base)]
    for i in range(12, 60):
        words = list(base[i % 12])
        words[rnd.randrange(300)] = "changed"
        rows.append((i, " ".join(words)))
    return rows + [(60, None), (61, ""), (62, " \t\n"), (63, "One"), (64, "one"), (65, "É one\xa0two  THREE four"),
                   (66, "long word " * 90_000), (7, "repeated id"), (None, "no id here"), (None, "One"), (0, rows[0][1])]


def key(row):
    return tuple((x is None, x) for x in row)


def test_groups_match_brute_force(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = [tuple(r) for r in simhash.near_duplicates(docs.repartition(5)).collect()]
    assert sorted(got, key=key) == sorted(slow_groups(rows), key=key)


def test_one_document_of_each_group_stays(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    expected = {(i, t) for (i, t), (_, _, c) in zip(rows, slow_groups(rows)) if i == c and i is not None}
    assert set(kept) == expected | {(None, "no id here")}
    assert len(kept) == len(set(kept))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []


@pytest.mark.parametrize("group_rows", [20, 100_000])
def test_no_link_is_lost_however_small_the_groups(spark, group_rows):
    rnd = np.random.default_rng(3)
    centres = rnd.integers(0, 1 << 63, 15, dtype=np.uint64)
    flips = (np.uint64(1) << rnd.integers(0, 64, (15, 40), dtype=np.uint64)) | (
        np.uint64(1) << rnd.integers(0, 64, (15, 40), dtype=np.uint64))
    prints = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    root = np.arange(len(prints))
    for _ in range(len(prints)):
        new = root.copy()
        np.minimum.at(new, a, root[b])
        if (new == root).all():
            break
        root = new
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    links = simhash.link_fingerprints(frame, 2, group_rows).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    got = np.arange(len(prints))
    for _ in range(len(prints)):
        old = got.copy()
        for link in links:
            x, y = place[link.a], place[link.b]
            got[x] = got[y] = min(got[x], got[y])
        if (got == old).all():
            break
    assert (got == root).all()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, x) for x in range(6, 60)] + [(3, 3), (200, 199), (200, 199), (None, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {x: 5 for x in range(5, 60)} | {199: 199, 200: 199}
    assert got == expected


def test_hashes_are_those_of_sparks_xxhash64(spark):
    for text in ("", "a b c", "straße und weiter " * 9):
        print_ = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % (1 << 64)
        assert print_ == xxh64_intdigest(text.encode(), 42)
