"""Continuous load of till drop folders.

Deliveries land as one sub-folder per delivery (``<root>/<delivery>/<shop>_<till>.csv``).
Spark's file source remembers every path it has processed in the checkpoint,
so each delivered file is loaded once; a resend arrives in its own folder and
is therefore loaded again as its own file.  Each micro-batch runs the batch
rules (gate, header binding, typed checks) on the lines of the files that
arrived, and writes:

* accepted rows to the sales table,
* rejected rows and file statuses to tables of their own.

The files of one delivery can arrive in several batches.  Loading a file again
replaces its rows wherever they are, so a replayed batch, a new checkpoint or a
batch load of the same delivery leaves every file in the tables once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.till import load_till_lines
from vitrina.sources.linefiles import number_lines, split_path, text_with_metadata, with_lineage


def drop_lines(lineage: DataFrame) -> DataFrame:
    """``till_lines`` layout from numbered line files of a drop root."""
    numbered = split_path(number_lines(lineage))
    return numbered.select(
        F.col("folder").alias("delivery"), "file_name", "line_no", "line"
    )


def _in_folder(spark: SparkSession, drop_root: str) -> Column:
    """Whether a file is in a delivery folder, and not beside them."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(drop_root)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    path = F.regexp_replace("file_path", "^[^/]*//[^/]*", "")
    return F.size(F.split(path, "/")) > len(root.rstrip("/").split("/")) + 1


def stream_pos_drop(spark: SparkSession, drop_root: str, sales_target: str, rejects_target: str,
                    files_target: str, checkpoint: str, archive_dir: str | None = None,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the continuous till load; returns the ``StreamingQuery``.

    ``archive_dir`` moves processed files there (Spark's ``cleanSource``).
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    # Spark lists a path given to it in a task of its own, so these are the folders and not the files.
    stream = text_with_metadata(reader.load(f"{drop_root.rstrip('/')}/*")).where(_in_folder(spark, drop_root))

    def batch(df: DataFrame, batch_id: int) -> None:
        # Take scan-order ids on the batch's own scan and materialise them
        # once, so numbering and loading see the same rows.
        df = with_lineage(df).persist()
        try:
            if df.isEmpty():
                return
            load_till_lines(drop_lines(df), sales_target, rejects_target, files_target, whole_deliveries=False)
        finally:
            df.unpersist()

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
