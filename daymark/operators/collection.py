"""Plan which business days to fetch from each REST feed, and report collection progress."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from daymark.functions.calendar import is_weekday, weekday_at, weekday_number

FEED_DAY_KEYS = ["feed", "day"]


@dataclass(frozen=True)
class CollectionPolicy:
    """Settings that determine which days a run fetches.

    A feed's data is available after ``lag_days`` weekdays (at least one), unless overridden in ``feed_lag_days``. A
    feed without a watermark starts at ``backfill_from``, or ``initial_days`` before the last available day. At most
    ``day_limit`` backlog days are due and the rest are skipped. By default the newest are due and the watermark
    advances past the others; with ``oldest_first`` the oldest are due, so the feed catches up over several runs. The
    ``reprocess_days`` calendar days before each due day are refetched to pick up corrections.
    """

    lag_days: int = 1
    initial_days: int = 20
    backfill_from: date | None = None
    day_limit: int = 5
    oldest_first: bool = False
    reprocess_days: int = 0
    feed_lag_days: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.day_limit < 1 or self.reprocess_days < 0:
            raise ValueError(
                "day_limit must be positive and reprocess_days must not be negative"
            )


def compute_backlog(
    feeds: DataFrame,
    watermarks: DataFrame,
    business_date: date,
    policy: CollectionPolicy,
) -> DataFrame:
    """Return one row per feed and outstanding ``day``, with the feed's ``watermark`` and a ``due`` flag."""
    lag_overrides = [
        when(col("feed") == feed, days) for feed, days in policy.feed_lag_days.items()
    ]
    lag = greatest(coalesce(*lag_overrides, lit(policy.lag_days)), lit(1))
    last = weekday_number(date_sub(lit(business_date), 1)) + 1 - lag
    initial = (
        lit(policy.backfill_from)
        if policy.backfill_from
        else date_sub(weekday_at(last), policy.initial_days)
    )
    first = least(weekday_number(coalesce("watermark", date_sub(initial, 1))) + 1, last)
    ordered_weekdays = (
        sequence(first, last) if policy.oldest_first else sequence(last, first)
    )
    return (
        feeds.select("feed")
        .distinct()
        .join(watermarks, "feed", "left")
        .select("*", posexplode(ordered_weekdays).alias("turn", "number"))
        .withColumns(
            {"day": weekday_at(col("number")), "due": col("turn") < policy.day_limit}
        )
        .select(*FEED_DAY_KEYS, "watermark", "due")
    )


def select_days_to_fetch(
    backlog: DataFrame, policy: CollectionPolicy, retries: DataFrame | None = None
) -> DataFrame:
    """Return the backlog's due days, the preceding weekdays to reprocess, and any days in ``retries``."""
    days = (
        backlog.filter("due")
        .withColumn("days_back", explode(sequence(lit(0), lit(policy.reprocess_days))))
        .withColumn("day", date_sub("day", col("days_back")))
        .filter(is_weekday(col("day")))
    )
    if retries is not None:
        days = days.unionByName(
            retries.select(*FEED_DAY_KEYS), allowMissingColumns=True
        )
    return days.groupBy(*FEED_DAY_KEYS).agg(
        F.max("watermark").alias("watermark"),
        F.min("days_back").eqNullSafe(0).alias("due"),
    )


def build_fetch_plan(
    feeds: DataFrame,
    watermarks: DataFrame,
    business_date: date,
    policy: CollectionPolicy,
) -> DataFrame:
    """Return one row per feed and day to fetch. ``due`` is false for days that are only being reprocessed."""
    return select_days_to_fetch(
        compute_backlog(feeds, watermarks, business_date, policy), policy
    )


def get_latest_planned_responses(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the latest response for each planned day, selected by id alone to avoid parsing the other bodies."""
    latest_ids = (
        responses.groupBy("feed", col("requested_date").alias("day"))
        .agg(F.max("response_id").alias("response_id"))
        .join(plan, FEED_DAY_KEYS)
    )
    return responses.join(latest_ids.select("response_id"), "response_id", "left_semi")


def compute_day_outcomes(
    backlog: DataFrame, plan: DataFrame, collected: DataFrame
) -> DataFrame:
    """Return each outstanding or planned day with its ``metrics`` count and ``outcome``: collected, failed or skipped.

    A planned day with no metrics counts as failed.
    """
    metric_rows = collected.select(
        "feed", col("business_date").alias("day"), lit(True).alias("metric")
    )
    days = plan.withColumn("planned", lit(True))
    for df in (backlog, metric_rows):
        days = days.unionByName(df, allowMissingColumns=True)
    outcome = (
        when(count("metric") > 0, "collected")
        .when(count("planned") > 0, "failed")
        .otherwise("skipped")
    )
    return days.groupBy(*FEED_DAY_KEYS).agg(
        F.max("watermark").alias("watermark"),
        F.max("due").alias("due"),
        count("metric").alias("metrics"),
        outcome.alias("outcome"),
    )


def summarize_feed_outcomes(days: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_day_outcomes`` into per-feed counts with the old and new watermarks.

    The watermark moves only forward, and never past a failed due day.
    """
    outcome, day = col("outcome"), col("day")
    is_blocked = bool_or(col("due") & (outcome == "failed")).over(
        Window.partitionBy("feed").orderBy(day)
    )
    candidate_watermark = F.max(when(col("due") & ~col("blocked"), day))
    return (
        days.withColumn("blocked", is_blocked)
        .groupBy("feed")
        .agg(
            F.max("watermark").alias("old_watermark"),
            count_if(outcome == "skipped").alias("skipped_days"),
            count_if(outcome == "collected").alias("processed_days"),
            count_if(outcome == "failed").alias("failed_days"),
            F.sum("metrics").alias("metrics"),
            greatest(F.max("watermark"), candidate_watermark).alias("new_watermark"),
        )
    )
