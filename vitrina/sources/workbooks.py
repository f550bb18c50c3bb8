"""A folder of workbooks read as one table, one task per file.

Only file paths are listed through Spark (the binary content column is
pruned); the list is range-partitioned so each task gets its own file, and
each task opens its workbook, decodes the first sheet and yields typed rows.
Columns are bound by header name.
"""

from __future__ import annotations

import datetime as _dt
import decimal
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vitrina.sources.fileio import read_bytes
from vitrina.sources.xlsx_format import NUMBER, TEXT, TIME, cell_value, read_cells, times_of


def _converter(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        def conv(v):
            if v is None:
                return None
            if isinstance(v, float) and v.is_integer():
                return str(int(v))
            return str(v)
        return conv
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return lambda v: None if v is None or v == "" else int(float(v))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return lambda v: None if v is None or v == "" else float(v)
    if isinstance(dtype, T.DecimalType):
        q = decimal.Decimal(1).scaleb(-dtype.scale)
        return lambda v: None if v is None or v == "" else decimal.Decimal(repr(v) if isinstance(v, float) else str(v)).quantize(q, rounding=decimal.ROUND_HALF_UP)
    if isinstance(dtype, T.BooleanType):
        return lambda v: None if v is None else bool(v)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return lambda v: v if isinstance(v, _dt.datetime) or v is None else _dt.datetime.fromisoformat(str(v))
    if isinstance(dtype, T.DateType):
        return lambda v: v.date() if isinstance(v, _dt.datetime) else v
    raise TypeError(f"unsupported column type {dtype}")


def _typed(dtype: T.DataType, kind: np.ndarray, text: pa.Array) -> pa.Array:
    """The values of one column's cells, at once where all are of the kind that the type is written as."""
    target = to_arrow_type(dtype)
    usual = {T.StringType: TEXT, T.TimestampNTZType: TIME, T.DateType: TIME}.get(type(dtype), NUMBER)
    if (kind == usual).all():
        try:
            if usual == TEXT:
                return text
            if usual == TIME:
                return times_of(text).cast(target, safe=False)
            if isinstance(dtype, T.DecimalType):
                exact = text.cast(pa.float64()).cast(pa.string()).cast(pa.decimal128(38, 18))
                return pc.round(exact, dtype.scale, "half_towards_infinity").cast(target)
            if not isinstance(dtype, T.BooleanType):
                return text.cast(target)
        except pa.ArrowInvalid:
            pass  # a number written in another way, such as 1E3 for a whole one
    conv = _converter(dtype)
    return pa.array([conv(cell_value(k, t)) for k, t in zip(kind, text.to_pylist())], target)


def scan_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx",
                   source_column: str | None = None) -> DataFrame:
    """Read the first sheet of every workbook under ``path`` into ``schema``.

    The first sheet row is the header; columns of ``schema`` are looked up
    by name and missing ones are null.  ``source_column`` adds the file path.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    )
    n = files.count()
    out_schema = schema
    if source_column:
        out_schema = T.StructType(list(schema.fields) + [T.StructField(source_column, T.StringType())])
    if n == 0:
        return spark.createDataFrame([], out_schema)
    # Sheets have no time zones: their times are read as they stand, then taken as the session's.
    types = [T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType for f in out_schema]
    names = out_schema.fieldNames()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in (p for batch in batches for p in batch["path"].to_pylist()):
            places = None
            for cells in read_cells(read_bytes(p)):
                if not cells.height:
                    continue
                top = 0
                if places is None:
                    header = cells.row == 0
                    titles = [cell_value(k, t) for k, t in zip(cells.kind[header], cells.text.filter(pa.array(header)).to_pylist())]
                    places, top = dict(zip(titles, cells.column[header])), 1
                columns = []
                for name, dtype in zip(names, types):
                    if name == source_column:
                        columns.append(pa.array([p] * (cells.height - top), pa.string()))
                        continue
                    mine = np.flatnonzero((cells.column == places.get(name, -1)) & (cells.row >= top))
                    values = _typed(dtype, cells.kind[mine], cells.text.take(pa.array(mine, pa.int64())))
                    place = np.full(cells.height, -1)
                    place[cells.row[mine]] = np.arange(len(mine))
                    columns.append(values.take(pa.array(place[top:], mask=place[top:] < 0)))
                yield pa.RecordBatch.from_arrays(columns, names)

    read = T.StructType([T.StructField(f.name, t) for f, t in zip(out_schema, types)])
    found = files.repartitionByRange(n, "path").mapInArrow(decode, read)
    return found.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in out_schema))
