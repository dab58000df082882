"""Stream range query responses into the catalog and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.catalog import POINT_KEY
from daymark.plans.load_points import register_and_deduplicate_points
from daymark.session import materialize
from daymark.storage.facts import FactStore, build_pushdown_filter
from daymark.streaming.runner import StreamContext


def load_continuously(
    context: StreamContext, seed_folder: str | None = None
) -> StreamingQuery:
    """Upsert the points from each micro-batch of responses. The tables are seeded from ``seed_folder``.

    Each stored point records its response id, so a late-arriving response never overwrites a newer one.
    """
    facts = FactStore(context.warehouse, seed_folder)

    def write_batch(responses: DataFrame) -> None:
        incoming = materialize(register_and_deduplicate_points(responses, facts))
        candidates = facts.loaded_points().filter(build_pushdown_filter(incoming))
        existing = candidates.select(*POINT_KEY, col("response_id").alias("stored_id"))
        should_upsert = col("stored_id").isNull() | (
            col("response_id") >= col("stored_id")
        )
        facts.upsert(incoming.join(existing, POINT_KEY, "left").filter(should_upsert))

    return context.start(context.read("range_responses"), write_batch, facts.compact)
