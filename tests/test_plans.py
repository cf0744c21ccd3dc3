"""Plan shape: filters reach the scan, no Python in hot paths, no cross products."""

import pytest

from seatledger import jobs
from seatledger.__main__ import job_names


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [name for name in job_names() if not name.startswith("stream_")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cross_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} plan contains {bad}"


def test_small_purchase_filter_is_pushed_to_parquet(spark, sf001):
    from seatledger.plans.spending import small_purchases
    plan = _plan(small_purchases(jobs._t(spark, sf001, "purchases")))
    assert "PushedFilters: [IsNotNull(TransTotal), LessThanOrEqual(TransTotal,100.0)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.table_status(spark, sf001))
    assert "ReadSchema: struct<pi_table:string,pi_test:string>" in plan


def test_aggregations_are_two_phase(spark, sf001):
    plan = _plan(jobs.customer_spend_totals(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan
