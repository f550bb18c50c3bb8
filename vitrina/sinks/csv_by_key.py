"""One headed CSV file per key combination, written by Spark's CSV writer.

Rows are clustered so each key combination lands in exactly one task and
file; the writer streams rows, so no group is held in memory.  Spark names
files ``part-*`` inside ``key=value`` folders, so the files are then renamed
to the requested flat names through the Hadoop file-system API -- a metadata
operation on the driver, no data passes through it.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def write_csv_by_key(df: DataFrame, keys: Sequence[str], target: str,
                     file_name: Callable[..., str], columns: Sequence[str],
                     staging: str, **csv_options) -> DataFrame:
    """Write one CSV per distinct ``keys`` combination into ``target``.

    ``file_name(*key_values)`` names each file; ``staging`` is a new scratch
    folder (it must not exist) for the writer's output before renaming, and
    is removed afterwards.  Existing files in ``target`` are never replaced:
    a name clash is an error.  Returns a manifest with the key columns,
    ``file_name`` and ``rows`` (one row per output file).
    """
    spark = df.sparkSession
    options = {
        "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd", "lineSep": "\n",
    }
    options.update(csv_options)
    manifest = df.groupBy(*keys).agg(F.count("*").alias("rows")).collect()
    (
        df.select(*keys, *columns)
        .repartition(*keys)
        .write.mode("errorifexists")
        .options(**options)
        .partitionBy(*keys)
        .csv(staging)
    )
    fs, jvm = _fs(spark, target)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target))
    rows = []
    for m in manifest:
        values = [m[k] for k in keys]
        folder = staging.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in zip(keys, values))
        parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))
                 if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file in {folder}, found {len(parts)}")
        name = file_name(*values)
        dest = jvm.org.apache.hadoop.fs.Path(target.rstrip("/") + "/" + name)
        if fs.exists(dest):
            raise FileExistsError(f"{dest} already exists")
        fs.rename(parts[0], dest)
        rows.append((*values, name, m["rows"]))
    # The staging folder was created by this call above.
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    schema = df.select(*keys).schema.add("file_name", "string").add("rows", "long")
    return spark.createDataFrame(rows, schema)
