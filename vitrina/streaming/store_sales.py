"""Continuous per-store daily sales fact.

Receipt lines arrive as Parquet files.  Counting distinct receipts is not a
streaming aggregate, and a receipt's lines can arrive in different batches,
so each micro-batch stores *receipt partials* -- units, revenue, margin and
a member flag per (store, day, receipt) -- in a table partitioned by
``(sale_date, batch_id)``.  The batch then recomputes the fact rows of the
days it touched from all partials of those days (partition-pruned) and
replaces those ``sale_date`` partitions of the fact table.  A replayed batch
rewrites its own partials, so no line is counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.money import line_margin, line_revenue, money_sum
from vitrina.session import ensure_folder
from vitrina.sinks.tables import write_partitions

LINE_SCHEMA = (
    "order_id bigint, accepted_at timestamp_ntz, product_id bigint, quantity int, "
    "regular_price decimal(12,2), price decimal(12,2), cost_price decimal(12,2), store_id bigint, "
    "payment_type string, card_id bigint"
)


def receipt_partials(lines: DataFrame) -> DataFrame:
    """Per (store, day, receipt): units, revenue, margin sums and member flag."""
    return lines.groupBy("store_id", F.to_date("accepted_at").alias("sale_date"), "order_id").agg(
        F.max(F.col("card_id").isNotNull()).alias("member"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue"),
        F.sum(line_margin()).cast("decimal(38,2)").alias("margin"),
    )


def fact_from_partials(partials: DataFrame) -> DataFrame:
    """Daily store fact from receipt partials of any number of batches."""
    receipts = partials.groupBy("store_id", "sale_date", "order_id").agg(
        F.max("member").alias("member"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
    )
    return receipts.groupBy("store_id", "sale_date").agg(
        F.count("*").alias("receipts"),
        F.count_if("member").alias("member_receipts"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("margin", zero_when_empty=True).alias("margin_rub"),
    )


def update_store_daily_sales(spark: SparkSession, lines: DataFrame, batch_id: int,
                             partials_target: str, fact_target: str) -> None:
    """Fold one batch of receipt lines into the partials and the fact table."""
    parts = receipt_partials(lines).withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        write_partitions(parts, partials_target, ["sale_date", "batch_id"])
        # The days this batch touched: one value per calendar day.
        days = [r[0] for r in parts.select("sale_date").distinct().collect()]
        if not days:
            return
        touched = spark.read.parquet(partials_target).where(F.col("sale_date").isin(days))
        write_partitions(fact_from_partials(touched), fact_target, ["sale_date"])
    finally:
        parts.unpersist()


def stream_store_daily_sales(spark: SparkSession, source: str, partials_target: str, fact_target: str,
                             checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None):
    """Start the continuous fact update; returns the ``StreamingQuery``."""
    ensure_folder(spark, source)
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source)

    def batch(df: DataFrame, batch_id: int) -> None:
        update_store_daily_sales(spark, df, batch_id, partials_target, fact_target)

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
