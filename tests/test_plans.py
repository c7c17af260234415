"""Physical-plan properties: one input scan per estimator, no Python
evaluation, and a bounded bottom-k on both sides of the window-limit threshold."""

import pytest

from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.operators.combine import one_row
from freqmoments.plans import commands


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture()
def lineitem(spark, sf001):
    return spark.read.parquet(f"{sf001}/lineitem.parquet")


@pytest.mark.parametrize(
    "build",
    [
        lambda d: kmv.bjkst_f0(d, "l_orderkey", k=1024),
        lambda d: kmv.bjkst_f0(d, "l_orderkey", k=256),
        lambda d: tidemark.tidemark_f0(d, "l_orderkey"),
        lambda d: tow.tow_f2(d, "l_orderkey"),
        lambda d: exact.exact_f2(d, "l_orderkey"),
    ],
)
def test_one_scan_and_no_python(lineitem, build):
    plan = executed_plan(build(lineitem))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<l_orderkey:bigint>" in plan
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("k", [256, 1024, 20_000])
@pytest.mark.parametrize("by", [[], ["l_linenumber"]])
def test_bottom_k_is_trimmed_before_its_shuffle(spark, lineitem, k, by):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(kmv.kmv_sketch(lineitem, "l_orderkey", k=k, by=by))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "WindowGroupLimit" in plan and "Join" not in plan
    assert plan.count("FileScan parquet") == 1


def test_filters_reach_the_scan(lineitem):
    from pyspark.sql import functions as F

    plan = executed_plan(exact.exact_f0(lineitem.filter(F.col("l_linenumber") <= 3), "l_orderkey"))
    assert "PushedFilters: [IsNotNull(l_linenumber), LessThanOrEqual(l_linenumber,3)]" in plan


def test_all_sketches_of_a_column_share_one_scan(lineitem):
    figures = one_row(
        kmv.bjkst_f0(lineitem, "l_orderkey", k=1024).withColumnRenamed("f0_estimate", "kmv"),
        tidemark.tidemark_f0(lineitem, "l_orderkey"),
        tow.tow_f2(lineitem, "l_orderkey"),
    )
    assert executed_plan(figures).count("FileScan parquet") == 1


def test_exports_are_scanned_once(spark, tmp_path):
    folder = str(tmp_path / "exports")
    spark.range(500).selectExpr("concat('key', id % 90, ',x')").repartition(3).write.text(folder)
    assert executed_plan(commands.run_commands(spark, folder, ["exactF0", "exactF2", "BJKST 64 3", "tidemark 5", "ToW 10 3"])).count("FileScan text") == 1
    assert executed_plan(commands.folder_moments(spark, folder)).count("FileScan text") == 1
