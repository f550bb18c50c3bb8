"""Workbook reports: split over batches and books, and written in bounded memory."""

import tracemalloc

from pyspark.sql import functions as F

from vitrina.sinks.workbooks import write_reports_by_key
from vitrina.sources.fileio import read_bytes
from vitrina.sources.xlsx_format import SheetWriter, read_first_sheet


class Discarded:
    """A stream that only counts what is written to it."""

    size = 0

    def write(self, data):
        self.size += len(data)
        return len(data)

    def flush(self):
        pass


def test_a_long_sheet_needs_no_memory_for_its_rows():
    peaks = []
    for rows in (1_000, 40_000):
        out = Discarded()
        tracemalloc.start()
        with SheetWriter(out, ["n", "text"]) as sheet:
            for i in range(rows):
                sheet.add([i, f"line {i * 7919}"])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sheet.written == rows and out.size > rows
    assert peaks[1] < peaks[0] + 200_000


def test_reports_hold_all_rows_in_order_whatever_the_batch_size(spark, tmp_path):
    sizes = {"a": 95, "b": 1, "c": 40, None: 12}
    lines = [(k, i, f"{k}-{i}") for k, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(lines, "shop string, n int, text string").repartition(6, F.hash("text"))
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        manifest = write_reports_by_key(df, "shop", str(tmp_path), lambda k: f"{k}.xlsx", [("n", "No"), ("text", "Text")],
                                        [-F.col("n")], sheet_rows=41).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.report_name, r.rows) for r in manifest) == [
        ("None.xlsx", 12), ("a (2).xlsx", 40), ("a (3).xlsx", 15), ("a.xlsx", 40), ("b.xlsx", 1), ("c.xlsx", 40)]
    for k, n in sizes.items():
        got = []
        for r in sorted((r for r in manifest if r.shop == k), key=lambda r: (len(r.report_name), r.report_name)):
            header, *rows = read_first_sheet(read_bytes(f"{tmp_path}/{r.report_name}"))
            assert header == ["No", "Text"]
            got += rows
        assert got == [[i, f"{k}-{i}"] for i in reversed(range(n))]
