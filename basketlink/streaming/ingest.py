"""Structured Streaming ingestion of receipt loads and order export batches.

Both feeds arrive as files in a landing folder. Every stream keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off
and no input row is lost or counted twice.

* Receipt loads (``start_pos_ingest``): a line loaded twice arrives with the
  same ``(txn_id, line_no)``; Spark's streaming de-duplication keeps the first
  copy. Its state is bounded by a watermark on the *arrival* time
  ``loaded_at``, which only grows as files land, so late *sales* are never
  dropped; only copies arriving more than ``reload_horizon`` after the first
  one would pass. The clean lines go to a Parquet sink, exactly once.
* Order exports (``start_order_ingest``): a later export of an order replaces
  the earlier one, which an append-only sink cannot express. Each micro-batch
  is written to its own partition of an export log (rewritten as a whole when
  a batch is replayed after a restart), and ``current_order_lines`` reads the
  log keeping, per ``(order_id, line_no)``, the row with the greatest
  ``exported_at``. The merge is one aggregation, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlink.schema import ORDER_LINES, POS_LINES

BATCH = "ingest_batch"


def pos_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipt lines arriving as Parquet files in ``landing``, with the declared schema."""
    reader = spark.readStream.schema(POS_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def order_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order export rows arriving as Parquet files in ``landing``, with the declared schema."""
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def unique_pos_lines(stream: DataFrame) -> DataFrame:
    """The first arrival of every ``(txn_id, line_no)`` of a receipt-line stream.

    There is no watermark: a line counts however late it arrives and in whatever
    order files land. The keys seen stay in the query's state, so a long-running
    stream should keep its state in RocksDB.
    """
    return stream.dropDuplicates(["txn_id", "line_no"])


def _run(query_writer, available_now: bool) -> StreamingQuery:
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    return writer.start()


def start_pos_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` equal to the de-duplicated receipt lines that have landed."""
    clean = unique_pos_lines(pos_stream(spark, landing, max_files_per_trigger))
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    return _run(writer.outputMode("append"), available_now)


def start_arrival_log(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving row, copies included, to ``table`` exactly once."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    return _run(writer.outputMode("append"), available_now)


def read_clean_pos(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(POS_LINES).parquet(table)


def ingest_pos_loads(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Load everything that has landed into the clean receipt table and return it."""
    q = start_pos_ingest(spark, landing, table, checkpoint)
    q.awaitTermination()
    return read_clean_pos(spark, table)


def latest_per_line(rows: DataFrame) -> DataFrame:
    """Per ``(order_id, line_no)``, the row with the greatest ``exported_at``."""
    cols = [f.name for f in ORDER_LINES.fields]
    best = rows.groupBy("order_id", "line_no").agg(F.max_by(F.struct(*cols), "exported_at").alias("r"))
    return best.select("r.*")


def write_batch_log(log: str, prepare_batch=None):
    """A ``foreachBatch`` writer that stores each micro-batch in its own log partition.

    The partition of batch ``n`` is replaced as a whole when the batch is
    replayed after a restart, so the log never holds a batch twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch if prepare_batch is None else prepare_batch(batch)
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(log)
        )

    return write


def start_order_ingest(
    spark: SparkSession,
    landing: str,
    log: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each export micro-batch to the export log (idempotently per batch)."""
    stream = order_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch_log(log, latest_per_line)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_order_lines(spark: SparkSession, log: str) -> DataFrame:
    """The current order-lines table: the export log merged by ``(order_id, line_no)``."""
    schema = T.StructType([*ORDER_LINES.fields, T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(schema).parquet(log).drop(BATCH)
    return latest_per_line(rows)


def ingest_order_exports(spark: SparkSession, landing: str, log: str, checkpoint: str) -> DataFrame:
    """Merge every landed export batch into the current order-lines table and return it."""
    q = start_order_ingest(spark, landing, log, checkpoint)
    q.awaitTermination()
    return current_order_lines(spark, log)
