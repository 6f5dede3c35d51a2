"""Feed monitors kept current while receipt lines and order exports stream in.

``stream_late_line_alerts`` and ``hourly_load_volume`` are streaming operators
in their own right: alerts are raised from the de-duplicated stream and
written once each by an exactly-once sink; the hourly volume is an event-time
window aggregation on arrival time, emitted when the watermark closes an hour.
The other monitors are aggregates over the tables the ingestion streams keep
current (``basketlink.streaming.ingest``), so they absorb late and reloaded
lines exactly as those tables do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlink.functions.scalars import parse_export_date, platform_tender, utc_date
from basketlink.options import DEFAULT
from basketlink.streaming.ingest import BATCH, pos_stream, unique_pos_lines, write_batch_log

LATE_DAYS = 2


def lag_days() -> F.Column:
    return F.datediff(utc_date("loaded_at"), F.col("pos_date")).cast("int")


def start_late_line_alerts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """One alert per receipt line whose first arrival is over two days after its sale."""
    first = unique_pos_lines(pos_stream(spark, landing))
    alerts = first.withColumn("lag_days", lag_days()).where(F.col("lag_days") > LATE_DAYS).select(
        "txn_id", "line_no", "store", "pos_date", "loaded_at", "lag_days"
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    writer = writer.outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_hourly_load_volume(
    spark: SparkSession, landing: str, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Receipt lines arriving per store and UTC hour of load time.

    An event-time window aggregation on arrival time in update mode: every
    trigger writes the hours it changed, with their full current counts, to
    its own partition of a log, and ``hourly_load_volume`` keeps each hour's
    latest version. There is no watermark, so rows count however late their file lands.
    """
    rows = pos_stream(spark, landing)
    late = (F.col("pos_date") < F.date_sub(utc_date("loaded_at"), LATE_DAYS)).cast("int")
    per_hour = rows.groupBy(F.window("loaded_at", "1 hour").alias("w"), "store").agg(
        F.count(F.lit(1)).alias("arrived_rows"),
        F.size(F.collect_set(F.struct("txn_id", "line_no"))).alias("distinct_lines"),
        F.sum(late).alias("late_rows"),
    )
    out = per_hour.select(
        "store",
        F.col("w.start").alias("window_start"),
        F.col("arrived_rows").cast("bigint").alias("arrived_rows"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
    )
    writer = out.writeStream.outputMode("update").foreachBatch(write_batch_log(log)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_load_volume(spark: SparkSession, log: str) -> DataFrame:
    """The latest counts of every (store, hour) written by ``start_hourly_load_volume``."""
    rows = spark.read.parquet(log)
    latest = rows.groupBy("store", "window_start").agg(
        F.max_by(F.struct("arrived_rows", "distinct_lines", "late_rows"), BATCH).alias("r")
    )
    return latest.select("store", "window_start", "r.*")


def tender_sales_by_store_day(clean_pos: DataFrame) -> DataFrame:
    """Platform-card sales and receipts per store and sale date, over unique lines."""
    tender = clean_pos.where(platform_tender("account", DEFAULT.tender_codes, DEFAULT.account_match) == 1)
    return tender.groupBy("store", "pos_date").agg(
        F.sum("line_sales").cast("decimal(38,2)").alias("tender_sales"),
        F.countDistinct("txn_id").alias("tender_receipts"),
    )


def receipt_totals(clean_pos: DataFrame) -> DataFrame:
    """Basket totals per receipt over its unique lines."""
    sale = (F.col("qty") > 0) & (F.col("line_sales") > 0)
    return clean_pos.groupBy("txn_id").agg(
        F.min("store").alias("store"),
        F.min("pos_date").alias("pos_date"),
        F.countDistinct("line_no").alias("line_count"),
        F.count(F.when(sale, True)).alias("sale_lines"),
        F.sum("qty").cast("decimal(28,2)").alias("qty_total"),
        F.sum("line_sales").cast("decimal(28,2)").alias("sales_total"),
    )


def order_intake_by_store_day(current_lines: DataFrame) -> DataFrame:
    """Delivered orders, lines and revenue per store and delivery day, over current lines."""
    dated = current_lines.withColumn("delivery_day", parse_export_date("delivery_date")).where(
        F.col("delivery_day").isNotNull()
    )
    return dated.groupBy("store", F.col("delivery_day").alias("delivery_date")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
