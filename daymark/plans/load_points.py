"""Load the store's range query responses into the catalog and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from daymark.operators.catalog import POINT_KEY, with_canonical_names
from daymark.operators.skew import max_per_key
from daymark.plans.context import JobContext, JobResult, row_count_column
from daymark.session import materialize
from daymark.sources.documents import get_rejected_documents
from daymark.sources.range_responses import parse_response_series, explode_series_points
from daymark.storage.facts import FactStore, build_pushdown_filter


def register_and_deduplicate_points(
    responses: DataFrame, facts: FactStore
) -> DataFrame:
    """Register the responses' series and return the last point of the latest response per series and timestamp."""
    series = facts.with_ids(
        materialize(parse_response_series(responses)), spread_by=["response_id"]
    )
    points = explode_series_points(series).withColumnsRenamed(
        {"ts": "metric_timestamp", "value": "metric_value"}
    )
    return max_per_key(
        points,
        POINT_KEY,
        ["response_id", "series_pos", "sample_pos", "metric_value", "run_id"],
    )


def register_response_series(context: JobContext) -> JobResult:
    """Assign ids to the response series missing from the catalog, and return the updated catalog."""
    facts = context.facts()
    existing = facts.catalog()
    added = facts.register(parse_response_series(context.table("range_responses")))
    existing_rows, new_rows = (
        with_canonical_names(df).withColumn("is_new", lit(df is added))
        for df in (existing, added)
    )
    return JobResult(
        existing_rows.unionByName(new_rows), added.agg(count("*").alias("series_added"))
    )


def load_responses(context: JobContext, fold: bool = True) -> JobResult:
    """Upsert the responses' points and return the full fact table, with each row's change type in ``change``.

    With ``fold``, new points are compacted into monthly chunks immediately; frequent loads defer that to ``compact``.
    """
    facts = context.facts()
    existing = facts.points()
    upserted = facts.upsert(
        register_and_deduplicate_points(context.table("range_responses"), facts)
    )
    if fold:
        facts.compact()

    pushdown_filter = build_pushdown_filter(upserted)
    payload = struct("metric_value", "run_id")
    change = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    merged = (
        existing.filter(pushdown_filter)
        .select(*POINT_KEY, payload.alias("old"))
        .join(upserted.select(*POINT_KEY, payload.alias("new")), POINT_KEY, "full")
        .withColumn("current", coalesce("new", "old"))
        .select(*POINT_KEY, "current.*", change.alias("change"))
    )
    all_points = merged.unionByName(
        existing.filter(~pushdown_filter)
        .drop("response_id")
        .withColumn("change", lit("kept"))
    )
    counts = [
        count_if(col("change") == change).alias(change)
        for change in ("inserted", "updated")
    ]
    rejected = get_rejected_documents(context.table("range_responses"), "body")
    return JobResult(
        all_points,
        merged.agg(*counts).withColumn("refused_bodies", row_count_column(rejected)),
    )
