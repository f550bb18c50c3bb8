"""Readers on small files the tests write themselves."""

import csv
import os
import uuid

from vitrina.operators.shaping import order_by_measure, project_columns, union_extracts
from vitrina.sources.mixed_csv import read_by_position, scan_csv_folder


def _folder(scratch):
    root = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(root)
    return root


def test_mixed_encodings_decode_to_the_same_rows(spark, scratch):
    root = _folder(scratch)
    # The same Cyrillic rows saved in two encodings, plus files that must be skipped.
    text = 'Дата;Номер;Поставщик\n01.02.2024;007;"ООО ""Ромашка; и Ко"""\n1.2.2024;РН-1;ЕАПТЕКА\n'
    with open(os.path.join(root, "a.csv"), "wb") as fh:
        fh.write(text.encode("cp1251"))
    with open(os.path.join(root, "b.CSV"), "wb") as fh:
        fh.write(text.encode("utf-8"))
    with open(os.path.join(root, "c.txt"), "wb") as fh:
        fh.write(text.encode("utf-8"))
    rows = scan_csv_folder(spark, root).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append((r.file_line_no, dict(r.fields)))
    assert set(by_file) == {"a.csv", "b.CSV"}
    assert sorted(by_file["a.csv"]) == sorted(by_file["b.CSV"])
    first = dict(sorted(by_file["a.csv"])[0][1])
    assert first == {"Дата": "01.02.2024", "Номер": "007", "Поставщик": 'ООО "Ромашка; и Ко"'}
    enc = {r.source_file: r.file_encoding for r in rows}
    assert enc == {"a.csv": "cp1251", "b.CSV": "utf-8"}


def test_positional_binding_rejects_other_widths(spark, scratch):
    root = _folder(scratch)
    with open(os.path.join(root, "ok.csv"), "w", encoding="utf-8") as fh:
        fh.write("x;y\n1;2\n")
    df = read_by_position(spark, root, ["first", "second"])
    assert [(r.row_no, r.first, r.second) for r in df.collect()] == [(1, "1", "2")]
    with open(os.path.join(root, "bad.csv"), "w", encoding="utf-8") as fh:
        fh.write("x;y;z\n1;2;3\n")
    try:
        read_by_position(spark, root, ["first", "second"])
        raise AssertionError("a three-column file must be refused")
    except ValueError as exc:
        assert "bad.csv" in str(exc)


def test_line_breaks_stay_inside_quoted_fields(spark, scratch):
    root = _folder(scratch)
    text = 'x;y\n"Ромашка\n""и\n\nКо""";2\n3\n;" 4;"\n'
    for name, encoding in (("a.csv", "utf-8"), ("b.csv", "cp1251")):
        with open(os.path.join(root, name), "w", encoding=encoding, newline="") as fh:
            fh.write(text)
    rows = read_by_position(spark, root, ["first", "second"]).orderBy("source_file", "row_no").collect()
    fields = [(1, 'Ромашка\n"и\n\nКо"', "2"), (2, "3", None), (3, None, " 4;")]
    assert [tuple(r) for r in rows] == [
        (name, encoding, *f) for name, encoding in (("a.csv", "utf-8"), ("b.csv", "cp1251")) for f in fields]


def test_one_file_is_read_in_blocks(spark, scratch):
    """Made-up records, some with many line breaks, in blocks that start anywhere."""
    root = _folder(scratch)
    rows = [(str(i), "\n" * (i % 7) + 'ж;"' * (i % 3) + "\n\r\n" * (i % 2) + "x") for i in range(400)]
    with open(os.path.join(root, "a.csv"), "w", encoding="cp1251", newline="") as file:
        file.write("n;text\r\n\r\n")
        csv.writer(file, delimiter=";").writerows(rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "500b")
        assert spark.read.text(root).rdd.getNumPartitions() > 8
        found = read_by_position(spark, root, ["n", "text"]).orderBy("row_no").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(r.row_no, r.n, r.text) for r in found] == [(i + 1, *row) for i, row in enumerate(rows)]


def test_repeated_header_keeps_first_column(spark, scratch):
    root = _folder(scratch)
    with open(os.path.join(root, "d.csv"), "w", encoding="utf-8") as fh:
        fh.write("a;b;a\n1;2;3\n4\n")
    rows = sorted(scan_csv_folder(spark, root).collect(), key=lambda r: r.file_line_no)
    assert dict(rows[0].fields) == {"a": "1", "b": "2"}
    assert dict(rows[1].fields) == {"a": "4"}


def test_shaping_helpers(spark):
    df = spark.createDataFrame([("x", 3), ("y", 5), ("z", 5), ("w", None)], "k string, v int")
    pos = {r.k: r.position for r in order_by_measure(df, "v", ["k"]).collect()}
    assert pos == {"y": 1, "z": 2, "x": 3, "w": 4}
    proj = project_columns(df, [("key", "k"), ("copy", "k")])
    assert proj.columns == ["key", "copy"]
    stacked = union_extracts(df, spark.createDataFrame([("q",)], "k string"))
    assert stacked.count() == 5 and stacked.where("v is null").count() == 2


def test_forced_encoding(spark, scratch):
    root = _folder(scratch)
    with open(os.path.join(root, "a.csv"), "wb") as fh:
        fh.write("Имя\nЁж\n".encode("cp1251"))
    rows = scan_csv_folder(spark, root, encoding="cp1251").collect()
    assert [dict(r.fields) for r in rows] == [{"Имя": "Ёж"}] and rows[0].file_encoding == "cp1251"


def test_rename_and_require(spark):
    from vitrina.operators.shaping import rename_by_position, require_fields

    df = spark.createDataFrame([(None, "", 1)], "a string, b string, c int")
    assert rename_by_position(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    try:
        rename_by_position(df, ["x"])
        raise AssertionError("a width mismatch must fail")
    except ValueError:
        pass
    assert list(require_fields(df, ["a", "b"]).first().missing) == ["a"]
