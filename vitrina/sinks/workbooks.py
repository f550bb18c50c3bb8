"""Workbook (xlsx) outputs written on the executors.

``write_reports_by_key`` writes one workbook per key value -- e.g. one
reconciliation report per pharmacy input file.  Rows are sorted by report and
written as they come, so a task holds one batch of them whatever the length of
the report, and only a manifest (one row per file) comes back.  A workbook
sheet holds at most 1,048,576 rows; longer reports go on in further workbooks.
``write_workbooks`` writes every partition of a DataFrame as its own
workbook(s), for exports that need no grouping.
"""

from __future__ import annotations

from itertools import count, groupby
from typing import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root
from vitrina.sources.fileio import open_output
from vitrina.sources.xlsx_format import SheetWriter

SHEET_ROW_LIMIT = 1_048_576


def _cell_values(pdf: pd.DataFrame):
    for row in pdf.itertuples(index=False, name=None):
        yield [None if (v is None or (isinstance(v, float) and v != v) or v is pd.NaT) else
               (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v) for v in row]


def write_reports_by_key(df: DataFrame, key: str, target: str, file_name: Callable[[str], str],
                         columns: Sequence[tuple], order_by: Sequence = (),
                         sheet_rows: int = SHEET_ROW_LIMIT) -> DataFrame:
    """One workbook per distinct ``key`` under ``target``; returns a manifest
    ``(key, report_name, rows)``.

    The reports are written when this returns.  A key with more rows than a
    sheet holds goes on in a second workbook, numbered in its name, and so on.

    ``columns`` lists ``(column, header)`` pairs in output order;
    ``file_name(key_value)`` gives the report's path relative to ``target``;
    ``order_by`` are column expressions sorting rows inside a report (they
    are computed before grouping and used only for ordering).
    """
    cols = [c for c, _ in columns]
    headers = [h for _, h in columns]
    order_cols = [f"_o{i}" for i in range(len(order_by))]
    prepared = df.select(F.col(key).alias("_key"), *cols, *[o.alias(n) for o, n in zip(order_by, order_cols)])
    place = F.row_number().over(Window.partitionBy("_key").orderBy(*[F.asc_nulls_last(c) for c in order_cols or ["_key"]]))
    prepared = prepared.withColumn("_place", place).withColumn("_book", F.floor((F.col("_place") - 1) / (sheet_rows - 1)))
    prepared = prepared.repartition("_key", "_book").sortWithinPartitions("_key", "_book", "_place")
    root = target.rstrip("/")

    def books(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for (k, book), rows in batch.groupby(["_key", "_book"], sort=False, dropna=False):
                yield (None if pd.isna(k) else k, int(book)), rows[cols]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (k, book), parts in groupby(books(batches), lambda part: part[0]):
            name = file_name(k)
            if book:
                stem, dot, ending = name.rpartition(".")
                name = f"{stem} ({book + 1}){dot}{ending}"
            with open_output(f"{root}/{name}") as out, SheetWriter(out, headers) as sheet:
                for _, rows in parts:
                    for values in _cell_values(rows):
                        sheet.add(values)
            yield pd.DataFrame({key: [k], "report_name": [name], "rows": [sheet.written]})

    checkpoint_root(df.sparkSession)
    return prepared.mapInPandas(write, f"{key} string, report_name string, rows long").checkpoint()


def write_workbooks(df: DataFrame, target: str, prefix: str = "part",
                    max_rows: int = SHEET_ROW_LIMIT - 1) -> DataFrame:
    """Write each partition as one or more workbooks named
    ``<prefix>-<partition>-<n>.xlsx``; returns ``(file_name, rows)``."""
    cols = df.columns
    root = target.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        batches = (batch for batch in batches if len(batch))
        rest = next(batches, None)
        for n in count():
            if rest is None:
                return
            name = f"{prefix}-{part:05d}-{n:03d}.xlsx"
            with open_output(f"{root}/{name}") as out, SheetWriter(out, cols) as sheet:
                while rest is not None and sheet.written < max_rows:
                    room = max_rows - sheet.written
                    sheet.add_rows(rest[:room])
                    rest = rest[room:] if len(rest) > room else next(batches, None)
            yield pa.RecordBatch.from_pydict({"file_name": [name], "rows": [sheet.written]})

    return df.mapInArrow(write, "file_name string, rows long")
