"""Text files read as one row per physical line, with file lineage and the
exact line number.

Spark's text reader splits large files across tasks and has no row index.
Each row therefore records its file, the start of the file block (split) it
was read from and a ``monotonically_increasing_id`` taken in the scan, which
increases along a split.  Per (file, block), the smallest id and the line
count give the line's place inside the block; a running sum of line counts
over the blocks of a file (one row per block, so a small table) gives the
block's first line number.  Line numbers are 0-based, so a header is line 0.
Nothing is collected and no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root


def text_with_metadata(raw_text: DataFrame) -> DataFrame:
    """Keep the line text and the file metadata of a text-source DataFrame
    (works on streams too)."""
    return raw_text.select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def with_lineage(raw_text: DataFrame) -> DataFrame:
    """Line text, file path, block start and a scan-order id.

    Accepts a batch text-source DataFrame, or the output of
    :func:`text_with_metadata` for one micro-batch.  Must be applied directly
    on the scan, so the id is taken inside the scan's stage.
    """
    if "file_path" not in raw_text.columns:
        raw_text = text_with_metadata(raw_text)
    return raw_text.select(
        F.col("value").alias("line"),
        "file_path",
        "_block",
        F.monotonically_increasing_id().alias("_id"),
    )


def decoded_path(c) -> F.Column:
    """The file path as text: the metadata path is URI-encoded (``%20`` for a
    space, ``%D0%...`` for Cyrillic), while ``+`` stays literal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def number_lines(lineage: DataFrame) -> DataFrame:
    """Add the 0-based ``line_no`` to rows from :func:`with_lineage`.

    Lineage rows must be materialised (or deterministic on recomputation),
    because the block statistics and the rows are computed in two passes.
    """
    blocks = lineage.groupBy("file_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count("*").alias("_n")
    )
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "_block", "_first_id",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = lineage.join(offsets, ["file_path", "_block"])
    return joined.select(
        "file_path",
        (F.col("_offset") + F.col("_id") - F.col("_first_id")).cast("int").alias("line_no"),
        "line",
    )


def join_records(lineage: DataFrame) -> DataFrame:
    """CSV records from the lines of :func:`with_lineage`: ``file_path``, ``line_no`` (0-based) and ``line``.

    A line break inside double quotes belongs to its field, so the lines around
    it are one record; empty lines between records are left out.  Whether a line starts inside quotes depends on all quotes
    before it: they are counted per file block, and a running count over the
    blocks (one row each) tells every block how it starts.  So a file is read by
    as many tasks as it has blocks.  Needs materialised rows, as
    :func:`number_lines` does.
    """
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    in_block = Window.partitionBy("file_path", "_block").orderBy("_id")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    lines = lineage.withColumn("_quotes", quotes).withColumn("_odd", F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2)
    lines = lines.withColumn("_empty", F.col("line").isin("", "\r"))
    blocks = lines.groupBy("file_path", "_block").agg(
        F.sum("_quotes").alias("_quotes"), F.count_if(F.expr("_odd = 0 and not _empty")).alias("_even"),
        F.count_if(F.expr("_odd = 1 and not _empty")).alias("_odd"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_inside", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("_inside") == 0, F.col("_even")).otherwise(F.col("_odd"))
    blocks = blocks.withColumn("_starts", starts).select(
        "file_path", "_block", "_inside", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    lines = lines.join(blocks, ["file_path", "_block"])
    lines = lines.where("_odd != _inside or not _empty")
    number = F.col("_offset") + F.count_if(F.col("_odd") == F.col("_inside")).over(in_block) - 1
    parts = F.sort_array(F.collect_list(F.struct("_block", "_id", "line")))
    return lines.withColumn("line_no", number.cast("int")).groupBy("file_path", "line_no").agg(parts.alias("_parts")).select(
        "file_path", "line_no", F.array_join(F.col("_parts.line"), "\n").alias("line"))


def split_path(numbered: DataFrame) -> DataFrame:
    """Add ``folder`` (the parent folder name) and ``file_name`` as text."""
    path = decoded_path("file_path")
    return numbered.select(
        "*",
        F.element_at(F.split(path, "/"), -2).alias("folder"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
    )


def scan_line_files(spark: SparkSession, path: str, glob: str | None = None,
                    recursive: bool = False) -> DataFrame:
    """Batch read of text files under ``path``: one row per line with
    ``file_path, folder, file_name, line_no, line``.

    The lineage is checkpointed in the cluster's checkpoint folder before the
    two numbering passes, so line numbers cannot change if a task is re-run
    on a different split layout.
    """
    checkpoint_root(spark)
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lineage = with_lineage(reader.text(path)).checkpoint(eager=True)
    return split_path(number_lines(lineage))
