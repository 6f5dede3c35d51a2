"""Shape of the physical plans: no cartesian products or Python UDFs, filters at the scan."""

from basketlink.operators.orders import prepare_order_lines
from basketlink.operators.pos import prepare_pos_lines
from basketlink.plans import matching, profiles
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START
from basketlink.sources.tables import load_tables


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_receipt_filters_reach_the_scan(spark, data_dir):
    t = load_tables(spark, str(data_dir / "sf0.01"))
    orders = prepare_order_lines(t.order_lines, t.stores)
    pos = prepare_pos_lines(t.pos_lines, t.stores, t.products, orders, FULL_RANGE_START, FULL_RANGE_END)
    text = plan_text(pos)
    scans = [block for block in text.split("\n\n") if "pos_lines.parquet" in block]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(pos_date,2025-02-01)" in scan and "LessThanOrEqual(pos_date,2025-05-10)" in scan
        assert "GreaterThan(qty,0.00)" in scan and "GreaterThan(line_sales,0.00)" in scan
        # Only the columns the preparation needs are read from the receipt table.
        read_schema = scan.split("ReadSchema: ")[1].split("\n")[0]
        assert "loaded_at" not in read_schema and "prod_type" in read_schema


def test_matching_has_no_cartesian_product_or_python_udf(spark, data_dir):
    df = matching.matches(spark, str(data_dir / "sf0.01"))
    text = plan_text(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_profiles_have_no_cartesian_product(spark, data_dir):
    for job in (profiles.approx_heavy_upcs, profiles.top_upcs_by_store, profiles.daily_tender_reconciliation):
        text = plan_text(job(spark, str(data_dir / "sf0.01")))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
