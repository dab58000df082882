"""Resample series to a daily or weekday frequency.

Every analysis starts by aggregating points to one value per series and day. A series' size is then bounded by its
date range regardless of its point count, so per-series windows and arrays are safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    flatten,
    get,
    isnan,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
)

from daymark.clock import start_of_day
from daymark.frames import with_computed
from daymark.functions.calendar import is_weekday, utc_day, weekday_at, weekday_number
from daymark.functions.numbers import is_finite, is_infinite
from daymark.operators.catalog import SERIES_ID
from daymark.session import shuffle_partitions

HISTORY_DAYS = 365
MIN_MODEL_DAYS = 60
# A task that groups or sorts this many points needs less than 200 MB.
_POINTS_PER_TASK = 500_000


def running_series_window(keys: Sequence[str] = SERIES_ID) -> WindowSpec:
    """Return a window partitioned by series and ordered by day, ending at the current day."""
    return Window.partitionBy(*keys).orderBy("day")


def full_series_window(keys: Sequence[str] = SERIES_ID) -> WindowSpec:
    """Return an unbounded window over each series. It shares a sort and a pass with ``running_series_window``."""
    return running_series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def estimate_num_partitions(spark: SparkSession, points: int) -> int:
    """Estimate the partition count that keeps per-task memory bounded for the given number of points.

    Spark would size partitions by shuffle bytes, but a point takes twenty times that much memory once grouped.
    """
    return max(
        min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        1 + points // _POINTS_PER_TASK,
    )


def repartition_by_series(days: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition by series for downstream windows, aggregations and models.

    The partition count is explicit to prevent coalescing: that work costs far more than its data size suggests.
    """
    return days.repartition(
        max(shuffle_partitions(days.sparkSession), min_partitions), *SERIES_ID
    )


def join_by_series(
    left: DataFrame, right: DataFrame, histories: DataFrame
) -> DataFrame:
    """Join two DataFrames on the series key, using at least as many partitions as the materialized ``histories``.

    With the session's fixed partition count, each task would sort more and more series arrays as the table grows.
    """
    num_partitions = histories.rdd.getNumPartitions()
    return repartition_by_series(left, num_partitions).join(
        repartition_by_series(right, num_partitions), SERIES_ID
    )


def filter_points_since(points: DataFrame, first_day: date) -> DataFrame:
    """Return the points at or after the start of ``first_day``."""
    return points.filter(col("metric_timestamp") >= lit(start_of_day(first_day)))


def _day() -> Column:
    return utc_day(col("metric_timestamp")).alias("day")


def aggregate_daily(points: DataFrame) -> DataFrame:
    """Aggregate points by series and day into counts and the latest finite ``value`` (null if there is none)."""
    value = col("metric_value")
    ts = col("metric_timestamp")
    return points.groupBy(*SERIES_ID, _day()).agg(
        count("*").alias("points"),
        count_if(isnan(value)).alias("nan_points"),
        count_if(is_infinite(value)).alias("infinite_points"),
        F.max(ts).alias("last_ts"),
        max_by(value, when(is_finite(value), ts)).alias("value"),
    )


def finite_points(points: DataFrame) -> DataFrame:
    """Filter out NaN and infinite points and add a ``day`` column."""
    return points.filter(is_finite(col("metric_value"))).withColumn("day", _day())


def observed_days(points: DataFrame) -> DataFrame:
    """Return the latest finite ``value`` per series and day, partitioned by series."""
    latest = max_by("metric_value", "metric_timestamp").alias("value")
    num_partitions = estimate_num_partitions(points.sparkSession, points.count())
    keys = [*SERIES_ID, "day"]
    return repartition_by_series(
        finite_points(points)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(latest),
        num_partitions,
    )


def _explode_gaps(days: DataFrame) -> DataFrame:
    """Repeat each row daily until the next observation, ``gap`` days later. ``offset`` is days since the source row."""
    gap = coalesce(datediff(lead("day").over(running_series_window()), "day"), lit(1))
    return (
        days.withColumn("gap", gap)
        .withColumn("offset", explode(sequence(lit(0), col("gap") - 1)))
        .withColumns(
            {"day": date_add("day", col("offset")), "observed": col("offset") == 0}
        )
    )


def fill_gaps_all_methods(days: DataFrame) -> DataFrame:
    """Fill the missing days within each series by forward fill, backward fill, linear interpolation and the mean."""
    value = col("value")
    next_value = col("following")

    def fill_missing(fill_value: Column) -> Column:
        return when(col("observed"), value).otherwise(fill_value)

    window_columns = {
        "following": lead(value).over(running_series_window()),
        "mean": avg(value).over(full_series_window()),
    }
    return _explode_gaps(days.withColumns(window_columns)).select(
        *SERIES_ID,
        "day",
        "observed",
        value.alias("forward_fill"),
        fill_missing(next_value).alias("backward_fill"),
        fill_missing(value + (next_value - value) * col("offset") / col("gap")).alias(
            "linear_fill"
        ),
        fill_missing(col("mean")).alias("mean_fill"),
    )


def resample_to_weekdays(days: DataFrame, keys: Sequence[str] = SERIES_ID) -> DataFrame:
    """Resample each series to one ``value`` per weekday between its first and last day.

    Gaps are linearly interpolated over weekdays only. Weekend values are dropped but still count towards the date
    range, whose edges are padded with the nearest weekday value.
    """
    value = col("value")
    source_index = col("own")
    next_index = col("following")
    index = col("number")
    running_window = running_series_window(keys)
    full_window = full_series_window(keys)
    start_index = when(
        col("is_first"), weekday_number(date_sub("first_day", 1)) + 1
    ).otherwise(source_index)
    end_index = coalesce(next_index - 1, weekday_number(col("last_day")))
    interpolated = value + (col("following_value") - value) * (index - source_index) / (
        next_index - source_index
    )
    return (
        days.withColumns(
            {
                "first_day": F.min("day").over(full_window),
                "last_day": F.max("day").over(full_window),
            }
        )
        .filter(is_weekday(col("day")))
        .withColumn("own", weekday_number(col("day")))
        .withColumns(
            {
                "is_first": row_number().over(running_window) == 1,
                "following": lead(source_index).over(running_window),
                "following_value": lead(value).over(running_window),
            }
        )
        .withColumn("number", explode(sequence(start_index, end_index)))
        .select(
            *keys,
            weekday_at(index).alias("day"),
            (index == source_index).alias("observed"),
            coalesce(when(index > source_index, interpolated), value).alias("value"),
        )
    )


def collect_series_arrays(
    days: DataFrame, keys: Sequence[str] = SERIES_ID, **aggregates: Column
) -> DataFrame:
    """Collect each series' non-null ``values`` and their ``days`` (days since the epoch) into arrays sorted by day."""
    entry = when(
        col("value").isNotNull(), struct(unix_date("day").alias("day"), "value")
    )
    return (
        days.groupBy(*keys)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            *[c.alias(name) for name, c in aggregates.items()],
        )
        .transform(with_computed, days=col("entries.day"), values=col("entries.value"))
        .drop("entries")
    )


def histories(points: DataFrame) -> DataFrame:
    """Aggregate points into one row per series with its daily ``values``, their ``days`` and a ``has_infinite`` flag.

    ``filled`` holds a forward-filled value for every day from the first to the last.
    Points are shuffled once, by series and month, to mitigate skew. Only the monthly arrays are shuffled again.
    The points are counted first so that the partition count of both shuffles scales with the input.
    """
    num_partitions = estimate_num_partitions(points.sparkSession, points.count())
    value = col("metric_value")
    ts = col("metric_timestamp")
    month_keys = [*SERIES_ID, "month"]
    entry = when(
        col("value").isNotNull(), struct(unix_date("day").alias("day"), "value")
    )
    has_infinite = bool_or("has_infinite").alias("has_infinite")
    monthly_df = (
        points.select(*SERIES_ID, ts, value, trunc(_day(), "month").alias("month"))
        .repartition(num_partitions, *month_keys)
        .groupBy(*month_keys, _day())
        .agg(
            max_by(value, when(is_finite(value), ts)).alias("value"),
            bool_or(is_infinite(value)).alias("has_infinite"),
        )
        .groupBy(*month_keys)
        .agg(sort_array(collect_list(entry)).alias("entries"), has_infinite)
        .select(*month_keys, "entries.day", "entries.value", "has_infinite")
        .withColumnsRenamed({"day": "days", "value": "values"})
    )

    def forward_fill(value: Column, index: Column) -> Column:
        return array_repeat(
            value, coalesce(get("days", index + 1) - get("days", index), lit(1))
        )

    return (
        repartition_by_series(monthly_df, num_partitions)
        .groupBy(*SERIES_ID)
        .agg(
            sort_array(collect_list(struct("month", "days", "values"))).alias("months"),
            has_infinite,
        )
        .transform(
            with_computed, days=flatten("months.days"), values=flatten("months.values")
        )
        .withColumn("filled", flatten(transform("values", forward_fill)))
        .drop("months")
    )


def with_zscores(days: DataFrame) -> DataFrame:
    """Add ``z``, the per-series z-score based on the sample standard deviation, or 0 for a constant series."""
    shifted_value = col("rise")
    full_window = full_series_window()
    z = try_divide(
        shifted_value - avg(shifted_value).over(full_window),
        stddev_samp(shifted_value).over(full_window),
    )
    shifted_df = days.withColumn(
        "rise", col("value") - first("value").over(full_window)
    )
    return shifted_df.withColumn("z", coalesce(z, lit(0.0))).drop("rise")


def check_eligibility(
    catalog: DataFrame, points: DataFrame, min_days: int = MIN_MODEL_DAYS
) -> DataFrame:
    """Check whether each catalog series has enough valid history to be modelled, and report the reason if not."""
    count_columns = ["points", "nan_points", "infinite_points"]
    totals_df = (
        aggregate_daily(points)
        .groupBy(*SERIES_ID)
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            count("value").alias("valid_days"),
        )
    )
    status = (
        when(col("points") == 0, "no_data")
        .when(col("nan_points") == col("points"), "all_nan")
        .when(col("infinite_points") > 0, "infinite")
        .when(col("valid_days") < min_days, "too_short")
        .otherwise("admitted")
    )
    return (
        catalog.select(*SERIES_ID)
        .join(totals_df, SERIES_ID, "left")
        .fillna(0)
        .withColumn("verdict", status)
    )
