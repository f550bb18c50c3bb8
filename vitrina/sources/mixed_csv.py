"""Delimited text files whose encoding (cp1251 or UTF-8) varies by file.

Spark's text reader hands on the bytes of a line as they are.  Lines are joined
to records where a quoted field has a line break.  Per file, the bytes are then
tested with ``is_valid_utf8``; a file whose every record is valid UTF-8 is
decoded as UTF-8, any other file as cp1251 by mapping its upper-half bytes with
``translate``.  UTF-8 is tried first because a cp1251 decoder accepts almost any
byte sequence and would silently garble UTF-8 text.  Fields are then split on the
separator with double-quote quoting.  Everything runs in the JVM, and a large
file is split across tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.csvtext import split_csv_line
from vitrina.operators.joins import balanced_join
from vitrina.session import checkpoint_root
from vitrina.sources.linefiles import join_records, split_path, with_lineage

# The 128 upper-half byte values 0x80-0xFF as Latin-1 characters, and the
# characters the same bytes stand for in cp1251, both derived from Python's
# codecs (0x98 is undefined in cp1251 and becomes U+FFFD).
LATIN1_UPPER = bytes(range(0x80, 0x100)).decode("latin-1")
CP1251_UPPER = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")

CSV_GLOB = "*.[cC][sS][vV]"


def scan_raw_records(spark: SparkSession, path: str, glob: str = CSV_GLOB) -> DataFrame:
    """Records of every matching file as undecoded text, numbered from 0."""
    checkpoint_root(spark)
    raw = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path)
    records = split_path(join_records(with_lineage(raw).checkpoint(eager=True)))
    return records


def _decoded(raw: str, is_utf8: Column) -> Column:
    """Text from a column that holds a file's bytes."""
    latin1 = F.decode(F.col(raw).cast("binary"), "ISO-8859-1")
    return F.when(is_utf8, F.col(raw)).otherwise(F.translate(latin1, LATIN1_UPPER, CP1251_UPPER))


def decode_records(raw_lines: DataFrame, encoding: str = "auto") -> DataFrame:
    """Decode each file's records, detecting its encoding unless one is given.

    Adds ``file_encoding`` (``utf-8`` or ``cp1251``).  With ``auto`` the
    per-file decision is a partial aggregation joined back by file; with
    ``utf-8`` or ``cp1251`` every file is decoded that way.
    """
    if encoding != "auto":
        if encoding not in ("utf-8", "cp1251"):
            raise ValueError(f"unsupported encoding {encoding!r}")
        joined = raw_lines.withColumn("file_encoding", F.lit(encoding))
    else:
        per_file = raw_lines.groupBy("file_path").agg(
            F.bool_and(F.is_valid_utf8("line")).alias("_utf8")
        ).select("file_path", F.when(F.col("_utf8"), F.lit("utf-8")).otherwise(F.lit("cp1251")).alias("file_encoding"))
        joined = balanced_join(raw_lines, per_file, ["file_path"], ["file_path"])
    # Windows ends lines with a carriage return too.
    decoded = F.rtrim(_decoded("line", F.col("file_encoding") == "utf-8"), F.lit("\r"))
    return joined.select("file_path", "folder", "file_name", "line_no", "file_encoding", decoded.alias("line"))


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def read_by_position(spark: SparkSession, path: str, names: Sequence[str], sep: str = ";",
                     glob: str = CSV_GLOB) -> DataFrame:
    """Records of every matching file with fields bound to ``names`` by position.

    Each file's header must have exactly ``len(names)`` fields; files with
    another width make the job fail with their names.  ``row_no`` is the 1-based
    data record; fields that are empty or that a short record lacks are null.
    """
    records = decode_records(scan_raw_records(spark, path, glob)).withColumn("_f", split_csv_line("line", sep))
    misfits = records.where((F.col("line_no") == 0) & (F.size("_f") != len(names))).select("file_name").limit(20).collect()
    if misfits:
        raise ValueError(f"expected {len(names)} header columns in " + ", ".join(r[0] for r in misfits))
    return records.where("line_no > 0").select(
        F.col("file_name").alias("source_file"), "file_encoding", F.col("line_no").alias("row_no"),
        *[_empty_to_null(F.get("_f", F.lit(i))).alias(n) for i, n in enumerate(names)],
    )


def bind_by_header(decoded: DataFrame, mapping: Sequence[tuple], sep: str = ";") -> DataFrame:
    """Data rows with fields bound by header name.

    ``mapping`` lists ``(header text, column name)``; a file that lacks one makes
    the job fail.  The header of each file is resolved once into
    positions (a per-file table) and joined to its lines.
    """
    fields = split_csv_line("line", sep)
    lines = decoded.select("file_path", "file_name", "file_encoding", "line_no", fields.alias("_f"))
    headers = lines.where(F.col("line_no") == 0).select(
        "file_path",
        *[F.coalesce(F.array_position("_f", F.lit(h)), F.lit(0)).cast("int").alias(f"_p{i}")
          for i, (h, _) in enumerate(mapping)],
    )
    lacking = F.array_compact(F.array(*[F.when(F.col(f"_p{i}") == 0, F.lit(h)) for i, (h, _) in enumerate(mapping)]))
    misfits = headers.where(F.size(lacking) > 0).select("file_path", lacking).limit(20).collect()
    if misfits:
        raise ValueError("header columns are missing: " + ", ".join(f"{path} {names}" for path, names in misfits))
    joined = balanced_join(lines.where(F.col("line_no") > 0), headers, ["file_path"], ["file_path"])

    def bind(i: int) -> Column:
        p = F.col(f"_p{i}")
        return _empty_to_null(F.when((p > 0) & (p <= F.size("_f")), F.element_at("_f", p)))

    return joined.select(
        F.col("file_name").alias("source_file"), "file_encoding", F.col("line_no").alias("file_line_no"),
        *[bind(i).alias(name) for i, (_, name) in enumerate(mapping)],
    )


def bind_as_map(decoded: DataFrame, sep: str = ";") -> DataFrame:
    """Data rows as a ``map<header, value>`` per row, for folders whose files
    carry different or reordered headers; callers pick the keys they need.
    Repeated header names keep their first column."""
    fields = split_csv_line("line", sep)
    lines = decoded.select("file_path", "file_name", "file_encoding", "line_no", fields.alias("_f"))
    headers = lines.where(F.col("line_no") == 0).select("file_path", F.col("_f").alias("_h"))
    joined = balanced_join(lines.where(F.col("line_no") > 0), headers, ["file_path"], ["file_path"])
    width = F.least(F.size("_h"), F.size("_f"))
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
        lambda i: F.struct(
            F.element_at("_h", i).alias("k"),
            _empty_to_null(F.element_at("_f", i)).alias("v"),
            (F.array_position("_h", F.element_at("_h", i)) == i).alias("first"),
        ),
    )
    kept = F.transform(
        F.filter(F.slice(pairs, 1, width), lambda p: p["k"].isNotNull() & p["first"]),
        lambda p: F.struct(p["k"].alias("k"), p["v"].alias("v")),
    )
    return joined.select(
        F.col("file_name").alias("source_file"), "file_encoding", F.col("line_no").alias("file_line_no"),
        F.map_from_entries(kept).alias("fields"),
    )


def scan_csv_folder(spark: SparkSession, path: str, sep: str = ";", encoding: str = "auto",
                    glob: str = CSV_GLOB) -> DataFrame:
    """Every ``.csv`` (any case) directly under ``path``, decoded in the given
    encoding or each in its own (``auto``), one row per data line with its
    fields by header name."""
    return bind_as_map(decode_records(scan_raw_records(spark, path, glob), encoding), sep)
