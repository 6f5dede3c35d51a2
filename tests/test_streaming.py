"""Streaming ingestion and monitors against their batch equivalents, across a restart."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from basketlink.sources.tables import read_order_lines, read_pos_lines
from basketlink.streaming import ingest, monitors
from basketlink.plans.matching import matches


def land_in_two_waves(df, time_col, folder):
    cut = df.agg(F.percentile_approx(time_col, 0.5)).first()[0]
    first = df.where(F.col(time_col) <= F.lit(cut))
    second = df.where(F.col(time_col) > F.lit(cut))
    return first, second


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_receipt_ingest_and_monitors_survive_a_restart(spark, data_dir, tmp_path):
    pos = read_pos_lines(spark, str(data_dir / "sf0.001"))
    landing = tmp_path / "landing"
    first, second = land_in_two_waves(pos, "loaded_at", landing)
    first.coalesce(1).write.parquet(str(landing / "a"))
    table, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    alerts, alerts_ckpt = str(tmp_path / "alerts"), str(tmp_path / "alerts_ckpt")
    hourly, hourly_ckpt = str(tmp_path / "hourly"), str(tmp_path / "hourly_ckpt")
    src = str(landing / "*")
    ingest.ingest_pos_loads(spark, src, table, ckpt)
    monitors.start_late_line_alerts(spark, src, alerts, alerts_ckpt).awaitTermination()
    monitors.start_hourly_load_volume(spark, src, hourly, hourly_ckpt).awaitTermination()
    # The second wave lands after a stop; the same checkpoints resume the streams.
    second.coalesce(1).write.parquet(str(landing / "b"))
    clean = ingest.ingest_pos_loads(spark, src, table, ckpt)
    monitors.start_late_line_alerts(spark, src, alerts, alerts_ckpt).awaitTermination()
    monitors.start_hourly_load_volume(spark, src, hourly, hourly_ckpt).awaitTermination()
    # A third run with nothing new changes nothing.
    assert bag(ingest.ingest_pos_loads(spark, src, table, ckpt)) == bag(clean)
    assert bag(clean) == bag(pos.dropDuplicates(["txn_id", "line_no"]))
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("pos_date"))
    expected_alerts = pos.dropDuplicates(["txn_id", "line_no"]).withColumn("lag_days", lag.cast("int")).where("lag_days > 2")
    assert bag(spark.read.parquet(alerts).select("txn_id", "line_no", "lag_days")) == bag(
        expected_alerts.select("txn_id", "line_no", "lag_days")
    )
    truth = pos.groupBy("store", F.window("loaded_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)), F.countDistinct("txn_id", "line_no"),
        F.sum((F.col("pos_date") < F.date_sub(F.to_date("loaded_at"), 2)).cast("long")),
    )
    assert bag(monitors.hourly_load_volume(spark, hourly)) == bag(truth)


def test_order_exports_merge_latest_export(spark, data_dir, tmp_path):
    lines = read_order_lines(spark, str(data_dir / "odd"))
    landing = tmp_path / "landing"
    first, second = land_in_two_waves(lines, "exported_at", landing)
    second.coalesce(1).write.parquet(str(landing / "a"))
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    ingest.ingest_order_exports(spark, str(landing / "*"), log, ckpt)
    first.coalesce(1).write.parquet(str(landing / "b"))
    current = ingest.ingest_order_exports(spark, str(landing / "*"), log, ckpt)
    latest = lines.groupBy("order_id", "line_no").agg(F.max("exported_at").alias("exported_at"))
    expected = lines.join(latest, ["order_id", "line_no", "exported_at"]).dropDuplicates(["order_id", "line_no"])
    assert current.count() == expected.count()
    assert bag(current.select("order_id", "line_no", "exported_at")) == bag(
        expected.select("order_id", "line_no", "exported_at")
    )
