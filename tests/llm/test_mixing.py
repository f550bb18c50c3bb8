from collections import Counter

import pyarrow.parquet as pq

from vitrina.llm import mixing


def docs(spark, sizes, **more):
    rows = [(i, s, "x") for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, position string").repartition(4)


def test_no_source_is_ever_a_block_off_its_weight():
    weights = {"a": 5, "b": 3.3, "c": 0.001, None: 1}
    whole = list(mixing.whole_weights(weights).values())
    assert whole == [5000, 3300, 1, 1000]
    seen = Counter()
    for t, (source, block) in enumerate(mixing.schedule(whole, [9000, 1, 1, 1])):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[i] - (t + 1) * w / sum(whole)) < 1 for i, w in enumerate(whole))
    assert seen[0] == 9000


def test_every_document_is_placed_and_every_prefix_follows_the_weights(spark):
    sizes = {"big": 900, "mid": 210, None: 77, "one": 1}
    weights = {"big": 0.5, "mid": 0.3, None: 0.15, "one": 0.05}
    rows = mixing.mix_sources(docs(spark, sizes), weights, block_rows=4).collect()
    placed = sorted((r.position, r.row.source, r.row.doc_id, r.epoch) for r in rows)
    assert [p[0] for p in placed] == list(range(len(placed)))
    assert {(s, i) for _, s, i, _ in placed} == {(s, i) for s, n in sizes.items() for i in range(n)}
    for source, weight in weights.items():
        times = Counter(i for _, s, i, _ in placed if s == source)
        assert max(times.values()) - min(times.values()) <= 1
    seen = Counter()
    for position, source, _, _ in placed:
        seen[source] += 1
        if (position + 1) % 4 == 0:
            assert all(abs(seen[s] - w * (position + 1)) < 4 for s, w in weights.items())


def test_unnamed_sources_stay_out_and_columns_come_back(spark):
    table = docs(spark, {"a": 10, "b": 5})
    mixed = mixing.mix_documents(table, {"a": 1})
    assert mixed.columns == table.columns
    assert {r.source for r in mixed.collect()} == {"a"}
    assert mixing.mix_documents(table.limit(0)).collect() == []


def test_long_mixes_of_many_sources_follow_the_weights_to_the_end(spark):
    sizes = {"hot": 9000, "tiny": 3} | {f"s{i}": 2 for i in range(1100)}
    weights = mixing.tempered_weights(sizes)
    rows = mixing.mix_sources(docs(spark, sizes), block_rows=1).select("row.source", "row.doc_id", "position").collect()
    assert sorted(r.position for r in rows) == list(range(len(rows)))
    assert len({(r.source, r.doc_id) for r in rows}) == sum(sizes.values())
    seen = Counter(r.source for r in rows)
    assert all(abs(seen[s] - w / sum(weights.values()) * len(rows)) < 1 for s, w in weights.items())


def test_files_hold_the_documents_in_the_order_of_the_mix(spark, tmp_path):
    table = docs(spark, {"a": 300, "b": 200, "c": 40})
    mixing.mix_documents(table).write.parquet(f"{tmp_path}/mix")
    written = [tuple(r.values()) for f in sorted(tmp_path.glob("mix/part-*")) for r in pq.read_table(f).to_pylist()]
    assert written == [tuple(r.row) for r in mixing.mix_sources(table).orderBy("position").collect()]
