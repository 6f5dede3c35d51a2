from pyspark.sql import functions as F

from basketlink.sources.sinks import keep


def shuffles_held(spark):
    """How many shuffles have files that Spark still keeps track of."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return tracker.shuffleStatuses().size()


def test_kept_stages_leave_no_shuffle_files(spark):
    # Held, so that garbage collection cannot remove their shuffles.
    stages = [spark.range(1000).groupBy((F.col("id") % (7 + i)).alias("k")).count() for i in range(3)]
    before = shuffles_held(spark)
    kept = [keep(stage) for stage in stages]
    assert shuffles_held(spark) <= before
    assert [table.count() for table in kept] == [7, 8, 9]
