"""Plan checks: filters reach the scans, columns are pruned, no Python runs in reports."""

import importlib
import inspect

import pytest

from ledgerloom.plans import reports

REPORT_JOBS = [fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
               if fn.__module__ == reports.__name__ and hasattr(reports, name.upper() + "_SQL")]


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_market_share_pushes_filters_and_prunes(spark, small):
    plan = _plan(reports.market_share_report(spark, small))
    assert "EqualTo(source_type,CardExpense)" in plan
    assert "GreaterThanOrEqual(created_at,2022-01-01T00:00)" in plan
    assert "ReadSchema: struct<source_id:string,source_type:string,amount:decimal(9,2),created_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<id:string,name:string,category_code:int>" in plan


def test_segment_filter_reaches_merchant_scan(spark, small):
    plan = _plan(reports.segment_reach(spark, small))
    assert "In(category_code, [4784,7523])" in plan


@pytest.mark.parametrize("fn", REPORT_JOBS, ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("module,job", [("ledgerloom.plans.series", "previous_amount_delta"),
                                        ("ledgerloom.plans.series", "vehicle_fuel_log")])
def test_ordered_jobs_use_range_buckets(spark, small, module, job):
    df = getattr(importlib.import_module(module), job)(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan


def test_left_joins_on_sparse_keys_read_the_left_table_once(spark, workdir):
    from ledgerloom.operators.relational import left_join_nonnull
    spark.createDataFrame([(i, i % 3 or None) for i in range(30)], "id int, k int").write.parquet(f"{workdir}/left")
    right = spark.createDataFrame([(1, "one"), (0, "none")], "rk int, name string")
    joined = left_join_nonnull(spark.read.parquet(f"{workdir}/left"), right, "k", "rk")
    assert _plan(joined).count("Scan parquet") == 2  # once in the tree, once in its details
    assert sorted((r.id, r.k, r.name) for r in joined.collect()) == [(i, i % 3 or None, "one" if i % 3 == 1 else None) for i in range(30)]
