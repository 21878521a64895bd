"""Physical plans stay on the JVM, prune columns at the scan and pre-aggregate."""

from __future__ import annotations

import pytest

from conftest import tables
from linetally.plans import access, pairs, payments, prose, quality, saved_counts, scores, search

QUERIES = {
    name: getattr(module, name)
    for module in (prose, search, access, pairs, payments, scores, saved_counts, quality)
    for name in dir(module)
    if not name.startswith("_") and name.islower() and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and not name.endswith("_of") and name not in {"is_late"}
}
# Heavy-hitter summaries run as Arrow-batched pandas code inside each task
# (materialized before the final plan, so only row-at-a-time Python is ruled out).
PANDAS_SKETCHES = {"approx_top_queries", "approx_busiest_ips"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_evaluation(spark, name):
    text = plan_text(QUERIES[name](spark, tables("sf0.001")))
    if name in PANDAS_SKETCHES:
        assert "BatchEvalPython" not in text
    else:
        assert not any(node in text for node in PYTHON_NODES)


def test_counting_is_partially_aggregated_and_pruned(spark):
    text = plan_text(access.ip_count(spark, tables("sf0.001")))
    assert text.count("HashAggregate") >= 2
    assert "ReadSchema: struct<line:string>" in text


def test_top_k_uses_bounded_broadcast(spark):
    text = plan_text(payments.top_payments(spark, tables("sf0.001")))
    assert "BroadcastExchange" in text or "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text
