"""File jobs: exports re-read by the loaders, reports and workbooks."""

import datetime as dt
import io
import os
import sys
import uuid
import zipfile
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators.reconcile import REPORT_HEADERS
from vitrina.plans import reconcile
from vitrina.sinks.workbooks import write_workbooks
from vitrina.sources.workbooks import scan_workbooks
from vitrina.sources.xlsx_format import _NS, SheetWriter, read_cells, read_first_sheet, write_workbook


def _fresh(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


def test_reconciliation_reports(spark, sf01, scratch):
    root = _fresh(scratch, "reports")
    manifest = reconcile.write_reconciliation_reports(spark, sf01, run_date="2026-01-05", target=root).collect()
    rec = reconcile.reconcile_invoices(spark, sf01)
    assert sum(r.rows for r in manifest) == rec.count()
    one = next(r for r in manifest if "+" in r.source_file or " " in r.source_file)
    assert one.report_name.startswith("2026-01-05/") and one.report_name.endswith("_результат.xlsx")
    with open(os.path.join(root, one.report_name), "rb") as fh:
        rows = list(read_first_sheet(fh.read()))
    assert rows[0] == [h for _, h in REPORT_HEADERS]
    body = rows[1:]
    expected = rec.where(F.col("source_file") == one.source_file).collect()
    assert len(body) == len(expected)
    numbers = [int(r[0]) for r in body]
    assert numbers == sorted(numbers)


def test_workbook_codec_round_trip():
    # Made-up cells covering every supported type.
    rows = [["a", 1.5, True, dt.datetime(2025, 1, 2, 3, 4, 5, 678901), dt.date(2025, 2, 3), None, "<&>"]]
    back = list(read_first_sheet(write_workbook(rows, header=list("ABCDEFG"))))
    assert back[0] == list("ABCDEFG")
    assert back[1][:5] == ["a", 1.5, True, dt.datetime(2025, 1, 2, 3, 4, 5, 678901), dt.datetime(2025, 2, 3)]
    assert back[1][6] == "<&>"


def test_workbook_scan_round_trip(spark, sf01, scratch):
    root = _fresh(scratch, "wb")
    lines = spark.read.parquet(f"{sf01}/order_lines.parquet").limit(3000)
    lines = spark.createDataFrame(lines.collect(), lines.schema)
    write_workbooks(lines.repartition(3), root).collect()
    back = scan_workbooks(spark, root, lines.schema)
    assert back.rdd.getNumPartitions() >= 3
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_workbooks_take_few_calls_however_many_rows(tmp_path):
    # Made-up rows; one Python call for each of them would be too slow for millions.
    def calls(rows):
        table = pa.table({"n": np.arange(rows), "price": np.arange(rows) / 4, "text": ["a & b"] * rows}).to_batches()[0]
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event) if event == "call" else None)
        try:
            with SheetWriter(out := io.BytesIO(), table.schema.names) as sheet:
                sheet.add_rows(table)
            assert sum(cells.height for cells in read_cells(out.getvalue())) == rows + 1
        finally:
            sys.setprofile(None)
        return len(seen)

    assert calls(4000) < calls(400) + 1000


def test_workbook_scan_keeps_every_value(spark, scratch):
    root = _fresh(scratch, "values")
    # Made-up values: an id that no double can hold beside a missing one, early dates, text with marks and line breaks.
    rows = [(2**60 + 1, Decimal("0.05"), 0.1, True, dt.date(1950, 2, 3), dt.datetime(1960, 1, 2, 23, 59, 59, 999999), "<a> & 'b'\nc"),
            (None, None, None, None, None, None, None),
            (-5, Decimal("-12.30"), 1e300, False, dt.date(1890, 2, 3), dt.datetime(1890, 1, 2, 6), "")]
    df = spark.createDataFrame(rows, "id long, price decimal(12,2), x double, ok boolean, day date, at timestamp_ntz, text string")
    df = df.withColumn("seen", F.col("at").cast("timestamp")).coalesce(1)
    written = write_workbooks(df, root, max_rows=2).collect()
    assert [r.rows for r in written] == [2, 1]
    back = scan_workbooks(spark, root, df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_workbooks_of_other_programs(spark, tmp_path):
    # A made-up sheet with prefixes, formatted and shared text, a comment, CDATA and cells without references.
    sheet = """<?xml version="1.0"?><x:worksheet xmlns:x="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
      <x:cols><x:col min="1" max="2"/></x:cols><x:sheetData>
      <x:row><x:c t="s"><x:v>1</x:v></x:c><x:c t="s"><x:v>0</x:v></x:c></x:row>
      <x:row r="2"><x:c s="0" r="B2" t="inlineStr"><x:is><x:r><x:t>a&#233;</x:t></x:r><x:r><x:rPr><x:b/></x:rPr><x:t> &lt;b></x:t></x:r></x:is></x:c></x:row>
      <x:row/><!-- <x:row/> -->
      <x:row><x:c><x:f>1+1</x:f><x:v>2.6749999999999998</x:v></x:c><x:c t="str"><x:v><![CDATA[<c>]]></x:v></x:c><x:c/></x:row>
      </x:sheetData><x:tableParts count="0"/></x:worksheet>"""
    shared = f'<sst xmlns="{_NS}"><si><t>name</t></si><si><r><t>pri</t></r><r><t>ce</t></r></si></sst>'
    with zipfile.ZipFile(io.BytesIO(write_workbook([]))) as plain, zipfile.ZipFile(tmp_path / "other.xlsx", "w") as other:
        for part in plain.namelist():
            other.writestr(part, sheet if "sheet1" in part else plain.read(part))
        other.writestr("xl/sharedStrings.xml", shared)
    rows = list(read_first_sheet((tmp_path / "other.xlsx").read_bytes()))
    assert rows == [["price", "name"], [None, "a\u00e9 <b>"], [], [2.675, "<c>"]]
    back = scan_workbooks(spark, str(tmp_path), T._parse_datatype_string("name string, price decimal(12,2), other int"))
    assert [tuple(r) for r in back.collect()] == [("a\u00e9 <b>", None, None), (None, None, None), ("<c>", Decimal("2.68"), None)]
