"""Helpers for inspecting the executed plan and scan metrics of a collected DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame) -> str:
    """Return the final physical plan as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _iter_leaf_nodes(plan) -> Iterator:
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "AdaptiveSparkPlan":
            yield from _iter_leaf_nodes(leaf.executedPlan())
        elif leaf.nodeName().endswith("QueryStage"):
            yield from _iter_leaf_nodes(leaf.plan())
        else:
            yield leaf


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Sum a metric such as ``numFiles`` or ``numOutputRows`` over all Parquet scans."""
    leaves = _iter_leaf_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        leaf.metrics().apply(metric).value()
        for leaf in leaves
        if leaf.nodeName().startswith("Scan parquet")
    )
