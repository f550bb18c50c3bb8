"""Property tests: plans that must agree, whatever the data or partitioning."""

import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrina.operators import pareto
from vitrina.sources.linefiles import scan_line_files

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=60),
       st.one_of(st.none(), st.integers(1, 7)))
def test_ranged_running_total_equals_single_window(spark, values, buckets):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)], "id long, v decimal(10,2)")
    single = pareto.running_total_single(df, "v", ["id"]).select("id", "position", "cum", "total")
    ranged = pareto.running_total_ranged(df, "v", ["id"], buckets=buckets).select("id", "position", "cum", "total")
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, ranged.collect()))


@SETTINGS
@given(st.lists(st.integers(min_value=-3, max_value=50), min_size=1, max_size=40))
def test_abc_classes_agree_across_plans(spark, values):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)], "id long, v decimal(10,2)")
    a = pareto.abc_classify(df, "v", ["id"], ranged=False).orderBy("id").collect()
    b = pareto.abc_classify(df, "v", ["id"], ranged=True).orderBy("id").collect()
    assert [r.abc for r in a] == [r.abc for r in b]


def test_line_numbers_survive_file_splits(spark, scratch):
    root = os.path.join(scratch, "split-lines")
    os.makedirs(os.path.join(root, "d1"), exist_ok=True)
    expected = {}
    for f in range(3):
        lines = [f"file{f},line{i}," + "x" * (i % 17) for i in range(2000)]
        with open(os.path.join(root, "d1", f"{f}_1.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(f"{f}_1.csv", i): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = scan_line_files(spark, f"{root}/*/*")
        assert df.select(F.spark_partition_id()).distinct().count() > 3
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


_FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"Мыло;1.') ), max_size=8)


_KEYS = st.sampled_from(["oauth_consumer_key", "lis_result_sourcedid", "lis_outcome_service_url", "extra", "None"])
_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 5),
    st.text(alphabet=st.sampled_from(list("ab:/ ,}{Nonek'\"1")), max_size=10),
)


@SETTINGS
@given(st.lists(st.tuples(st.dictionaries(_KEYS, _VALUES, max_size=5), st.booleans(), st.booleans()),
                min_size=1, max_size=10))
def test_passback_matches_python_literals(spark, cases):
    import ast

    from vitrina.functions.passback import PASSBACK_FIELDS, extract_passback

    # Made-up callback parameter literals for the test.
    texts = []
    for d, u_prefix, trailing_comma in cases:
        items = []
        for k, v in d.items():
            value = repr(v)
            if u_prefix and isinstance(v, str):
                value = "u" + value
            items.append(f"{k!r}: {value}")
        texts.append("{" + ", ".join(items) + ("," if trailing_comma and items else "") + "}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: tuple(r.p) for r in df.select("t", extract_passback("t").alias("p")).collect()}
    for t in texts:
        value = ast.literal_eval(t)
        expected = tuple(value.get(k) if isinstance(value.get(k), str) else None for k in PASSBACK_FIELDS)
        assert got[t] == expected, t
