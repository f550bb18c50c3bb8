"""The corpus pipeline on small made-up tables with odd rows."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of these seven rivers flows north through the old capital before it meets the inland sea"


def write_tables(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_does_its_part(spark, tmp_path):
    rnd = random.Random(7)
    words = [a + b for a in ("re", "in", "ta", "mo", "su", "pel") for b in ("st", "ner", "lo", "king", "ed", "ra")]
    prose = [" ".join(rnd.choices(words, k=60)) + "." for _ in range(240)]
    junk = [" ".join(rnd.choices(words, k=60)).replace(" ", "$$ ") for _ in range(60)]
    leaks = [f"{prose[i]} {ITEM} {prose[i + 1]}" for i in range(5)]
    texts = prose + junk + leaks + [prose[0]] * 30
    rows = [(i, t, "en", "big" if i % 3 else "small", len(t)) for i, t in enumerate(texts)]
    odd = [(5000, None, None, None, None), (5001, "", "en", "big", 0), (None, prose[1], "en", None, 1), (5002, prose[2] * 2000, "en", "big", 1)]
    labels = [(i, int(i < 240), 0) for i in range(300) if i % 2] + [(None, 1, None), (3, None, None)]
    write_tables(spark, tmp_path, rows + odd, labels, [(1, ITEM), (2, None), (None, "a b c d e f")])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns or name == "sharding"
    quality, single, clean, mixed, sharded = (kept[name] for name, _ in corpus_pipeline.STAGES)
    assert len(set(range(240)) - set(quality)) <= 5 and len(set(range(240, 300)) & set(quality)) <= 5
    assert len(single) == len(set(single))
    copies = {0, *range(305, 335)}
    assert len(copies & set(single)) == 1
    assert set(range(2, 240)) & set(quality) <= set(single)
    assert set(single) - set(clean) == set(range(300, 305)) & set(single) != set()
    assert set(mixed) == set(clean) and sorted(mixed, key=str) == sorted(sharded, key=str)
    assert sorted(docs.select("shard").distinct().toPandas().shard) == list(range(8))


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
