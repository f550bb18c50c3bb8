from collections import defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from vitrina.llm import sharding


def test_shards_are_whole_gapless_and_near_equal(spark):
    rows = [(i, "x" * (i * 37 % 500), "y") for i in range(4000)] + [(None, None, "y"), (3, "", "y"), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = sharding.shard_documents(docs.repartition(7))
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    shards = defaultdict(list)
    for r in got.collect():
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(8))
    assert sorted(((r.doc_id, r.text) for own in shards.values() for r in own), key=str) == sorted(((r[0], r[1]) for r in rows), key=str)
    sizes = [sum(len(r.text or "") + 1 for r in own) for own in shards.values()]
    assert max(sizes) < 1.01 * min(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())


def test_one_more_shard_moves_few_documents(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    places = []
    for shards in (8, 9):
        placed = sharding.assign_shards(docs, shards, F.lit(1), [F.col("doc_id")], slack=0.1)
        places.append({r.row.doc_id: r.shard for r in placed.collect()})
    moved = sum(places[0][i] != places[1][i] for i in places[0])
    assert moved < 20_000 * 2 / 9


def test_sizes_and_checksums(spark, tmp_path):
    rows = [(1, "aé"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert {i: r.size for i, r in got.items()} == {1: 4, 2: 1, 3: 1}
    assert {i: r.text_crc32 for i, r in got.items()} == {1: crc32("aé".encode()), 2: 0, 3: 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(docs).collect() == []
