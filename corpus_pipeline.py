"""From raw documents to balanced shards of a training corpus.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the tables, from which it reads
labels or benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.decontamination import drop_contaminated
from vitrina.llm.mixing import mix_documents
from vitrina.llm.quality import keep_good_documents
from vitrina.llm.sharding import shard_documents
from vitrina.llm.simhash import drop_near_duplicates
from vitrina.session import read_table, scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, those of small sources more than once, so that sources have their target weights."""
    return mix_documents(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", no_near_duplicates),
    ("decontamination", no_benchmark_items),
    ("mixing", mixed_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes its result for the next to read."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
