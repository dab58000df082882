"""Detect outliers using Tukey's fences: 1.5 times the interquartile range (IQR) below Q1 or above Q3."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    exp,
    floor,
    get,
    greatest,
    inline,
    log,
    percentile_approx,
    size,
    sort_array,
    struct,
)

from daymark.frames import with_computed
from daymark.operators.catalog import SERIES_ID, join_series
from daymark.operators.daily import finite_points
from daymark.operators.skew import join_lookup
from daymark.session import materialize

IQR_MULTIPLIER = 1.5


def _fences() -> dict[str, Column]:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def quartiles(sorted_values: Column) -> dict[str, Column]:
    """Return ``q1`` and ``q3`` of a sorted array using linear interpolation."""

    def quantile(fraction: float) -> Column:
        index = (size(sorted_values) - 1) * fraction
        lower = get(sorted_values, floor(index).cast("int"))
        upper = get(sorted_values, ceil(index).cast("int"))
        return lower + (upper - lower) * (index % 1)

    return {"q1": quantile(0.25), "q3": quantile(0.75)}


def is_iqr_outlier(value: Column) -> Column:
    """Return whether a value is outside the fences for the row's ``q1`` and ``q3``, allowing for rounding error."""
    lower, upper = _fences().values()
    return greatest(lower - value, value - upper) > 1e-9 * (col("q3") - col("q1"))


def _with_outliers(histories: DataFrame) -> DataFrame:
    """Add quartiles and ``outliers``. Fewer than ten values or a zero IQR give no useful fences, and so no outliers."""
    has_fences = (size("values") >= 10) & (col("q1") < col("q3"))
    outliers = F.filter(
        arrays_zip("days", "values"),
        lambda point: has_fences & is_iqr_outlier(point["values"]),
    )
    with_sorted_values = histories.withColumn("ranked", sort_array("values"))
    return with_computed(
        with_sorted_values.withColumns(quartiles(col("ranked"))), outliers=outliers
    )


def find_outlier_days(histories: DataFrame) -> DataFrame:
    """Return the days on which each series falls outside its own fences."""
    return (
        _with_outliers(histories)
        .withColumns(_fences())
        .select(*SERIES_ID, inline("outliers").alias("day", "value"), *_fences())
        .withColumn("day", date_from_unix_date("day"))
    )


def collect_outlier_days(histories: DataFrame) -> DataFrame:
    """Return one row per series, with its outlier ``days`` as a sorted, possibly empty array of epoch days."""
    return _with_outliers(histories).select(*SERIES_ID, "outliers.days")


def detect_incident_days(histories: DataFrame, max_p_value: float = 1e-3) -> DataFrame:
    """Return the days on which a job has at least two outlier series, and significantly more than expected by chance.

    ``expected`` is the sum of the outlier rates of the series with a value that day. ``chance`` is the Chernoff bound
    on the probability of at least that many ``outliers``, assuming independent series. ``above`` counts outliers above
    the upper fence. ``furthest_metric_id`` is the series furthest beyond its fence in IQRs; ties go to the lowest ID.

    Counts are partially aggregated before the shuffle, so even a large job's shuffle size scales only with its days.
    """
    (lower, upper), value = _fences().values(), col("value")
    is_outlier = is_iqr_outlier(value)
    distance = greatest(lower - value, value - upper) / (col("q3") - col("q1"))
    outliers = col("outliers")
    expected = col("expected")
    return (
        _with_outliers(histories)
        .filter(size(outliers) > 0)
        .withColumn("rate", size(outliers) / size("days"))
        .select(
            *SERIES_ID,
            "q1",
            "q3",
            "rate",
            inline(arrays_zip("days", "values")).alias("day", "value"),
        )
        .groupBy("job_idx", date_from_unix_date("day").alias("day"))
        .agg(
            count_if(is_outlier).alias("outliers"),
            count_if(is_outlier & (value > upper)).alias("above"),
            F.min(struct(-distance, "metric_id"))["metric_id"].alias(
                "furthest_metric_id"
            ),
            F.sum("rate").alias("expected"),
        )
        .withColumn(
            "chance", exp(outliers - expected - outliers * log(outliers / expected))
        )
        .filter(
            (outliers >= 2) & (outliers > expected) & (col("chance") <= max_p_value)
        )
    )


def job_day_counts(points: DataFrame) -> DataFrame:
    """Count each job's distinct days with at least one finite point, as ``job_days``."""
    return (
        finite_points(points)
        .groupBy("job_idx")
        .agg(count_distinct("day").alias("job_days"))
    )


def estimate_metric_fences(
    points: DataFrame, catalog: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate quartiles and fences per metric name across all jobs, with an exact count of values outside the fences.

    The quartiles have a relative rank error of at most ``1 / accuracy``. They depend on sketch merge order, so they
    are materialized to ensure that every task, including retries, counts against the same fences.
    """
    value = col("metric_value")
    metric_names = catalog.select(*SERIES_ID, "metric_name")
    valid_points = finite_points(points)
    quartile_cols = {
        name: col("quartiles")[index]
        for index, name in enumerate(["q1", "median", "q3"])
    }
    fences = materialize(
        join_series(valid_points, metric_names)
        .groupBy("metric_name")
        .agg(
            count("*").alias("points"),
            percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
        )
        .withColumns(quartile_cols)
        .withColumns(_fences())
        .drop("quartiles")
    )
    series_fences = join_lookup(
        metric_names,
        fences.select("metric_name", *_fences()),
        ["metric_name"],
        SERIES_ID,
    )
    outlier_counts = (
        join_series(valid_points, series_fences)
        .filter(~value.between(col("lower_fence"), col("upper_fence")))
        .groupBy("metric_name")
        .agg(count("*").alias("outliers"))
    )
    return fences.join(outlier_counts, "metric_name", "left").fillna(0, ["outliers"])
