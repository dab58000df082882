"""Compute level, shape, autocorrelation and noise features for each series.

A feature is an aggregate over one row per value. Each row also carries its full series as an array, so lags and
quartiles are array lookups rather than window functions. Spark compiles the explode and the aggregates into one loop
that never copies the arrays, so any set of features takes a single pass and the exploded rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    covar_pop,
    get,
    greatest,
    inline,
    isnan,
    kurtosis,
    least,
    lit,
    log2,
    posexplode_outer,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    shiftright,
    signum,
    size,
    skewness,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from daymark.frames import with_computed
from daymark.functions.numbers import finite_or_null
from daymark.models.autocorrelation import persistence
from daymark.models.udf import apply_per_series
from daymark.operators.catalog import SERIES_ID
from daymark.operators.changepoints import find_changepoint_positions
from daymark.operators.outliers import is_iqr_outlier, quartiles

LAGS = (1, 7, 30, 90, 365)
SEASONAL_ACF_THRESHOLD = 0.3
PEAK_RADIUS = 10
MIN_SHAPE_VALUES = 10


def value_at_offset(offset: int) -> Column:
    """Return the value ``offset`` positions later (earlier if negative), or null if out of bounds."""
    return get("run", col("position") + offset)


def _autocorrelation(lag: int) -> Column:
    lagged = value_at_offset(-lag) - col("origin")
    current = when(col("position") >= lag, col("rise"))
    correlation = try_divide(
        covar_pop(lagged, current), stddev_pop(lagged) * stddev_pop(current)
    )
    return coalesce(finite_or_null(correlation), lit(0.0))


def _varies() -> Column:
    return F.min("value") < F.max("value")


def _mean() -> Column:
    return when(_varies(), avg("value")).otherwise(F.min("value"))


def _cv() -> Column:
    mean, std = _mean(), stddev_pop("rise")
    return when(mean == 0, math.inf).when(std != 0, std / F.abs(mean))


def _variance_stability() -> Column:
    mean = _mean()
    return when((mean > 0) & _varies(), 1 / (1 + stddev_pop("rise") / mean)).otherwise(
        0.0
    )


def _mad() -> Column:
    return avg(F.abs(col("rise") - col("mean_rise")))


def _stability() -> Column:
    mean = avg("value")
    return 1 / (
        1
        + try_divide(_mad(), when(mean == 0, stddev_pop("rise")).otherwise(F.abs(mean)))
    )


def _is_peak(radius: int, sign: int = 1) -> Column:
    """Check whether the value is strictly above (below if ``sign`` is -1) the ``radius`` values on each side."""
    position = col("position")
    value = col("value")
    in_bounds = position.between(radius, size("run") - (radius + 1))
    neighbours = concat(
        F.slice("run", position + (1 - radius), radius),
        F.slice("run", position + 2, radius),
    )
    return when(
        in_bounds,
        value > array_max(neighbours) if sign > 0 else value < array_min(neighbours),
    )


def _is_run_end(position: Column) -> Column:
    """Check whether ``position`` is the last occurrence of its value in the sorted array."""
    return ~get("ranked", position).eqNullSafe(get("ranked", position + 1))


def _cumulative_counts() -> Column:
    """Return the cumulative count for each distinct value, in ascending order."""
    return F.filter(
        sequence(lit(1), size("ranked")), lambda count: _is_run_end(count - 1)
    )


def _entropy_bits() -> Column:
    position = col("position")
    probability = (
        get("tallies", position) - coalesce(get("tallies", position - 1), lit(0))
    ) / size("run")
    return F.sum(probability * log2(1 / probability))


def _normalized_entropy() -> Column:
    return when(
        _varies(), least(_entropy_bits() / log2(F.count("*")), lit(1.0))
    ).otherwise(0.0)


# Each row has ``position`` and ``value``, plus the series-level ``run`` (values in time order), ``ranked`` (sorted),
# ``q1``, ``q3`` and ``origin`` (the upper median). Moments are computed on ``rise`` (value minus origin) to avoid
# losing precision when values are large and their variance is small.
FEATURES: dict[str, Callable[[], Column]] = {
    "n": lambda: F.count("value"),
    "varies": _varies,
    "mean": _mean,
    "std": lambda: stddev_pop("rise"),
    "variance": lambda: var_pop("rise"),
    "min_value": lambda: F.min("value"),
    "max_value": lambda: F.max("value"),
    "value_range": lambda: F.max("value") - F.min("value"),
    "cv": _cv,
    "variance_stability": _variance_stability,
    "skewness": lambda: skewness("rise"),
    "kurtosis": lambda: kurtosis("rise"),
    "iqr": lambda: F.max(col("q3") - col("q1")),
    "mad": _mad,
    "stability": _stability,
    "slope": lambda: regr_slope("rise", "position"),
    "trend_strength": lambda: F.abs(regr_slope("rise", "position")),
    "intercept": lambda: regr_intercept("value", "position"),
    "r2": lambda: regr_r2("rise", "position"),
    **{f"acf{lag}": partial(_autocorrelation, lag) for lag in LAGS},
    "zero_crossings": lambda: count_if(signum("value") != signum(value_at_offset(-1))),
    "local_maxima": lambda: count_if(_is_peak(1)),
    "local_minima": lambda: count_if(_is_peak(1, sign=-1)),
    "peaks": lambda: count_if(_is_peak(PEAK_RADIUS)),
    "outlier_ratio": lambda: avg(is_iqr_outlier(col("value")).cast("int")),
    "distinct_values": lambda: count_if(_is_run_end(col("position"))),
    "entropy_bits": _entropy_bits,
    "normalized_entropy": _normalized_entropy,
}

# Computed once per series before the explode, unless the input already has the column.
SERIES_FEATURES: dict[str, Callable[[], Column]] = {
    "data_points": lambda: size("days").cast("bigint"),
    "has_infinite": lambda: col("has_infinite"),
    "persistence": lambda: apply_per_series(persistence, "lag int", values=col("run"))[
        "lag"
    ],
    "changepoint_count": lambda: size(find_changepoint_positions(col("run"))["starts"]),
}

LEVEL_FEATURES = ("data_points", "mean", "std")
SHAPE_FEATURES = (
    "skewness",
    "kurtosis",
    "iqr",
    "stability",
    "slope",
    "entropy_bits",
    "acf1",
    "acf7",
    "acf30",
    "acf90",
    "persistence",
    "zero_crossings",
    "peaks",
    "outlier_ratio",
    "changepoint_count",
)


def compute_profile(
    histories: DataFrame,
    features: Sequence[str],
    filled: bool = True,
    custom: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the given features and ``custom`` aggregates per series, over its forward-filled or observed values."""
    series_columns = {
        name: SERIES_FEATURES[name]()
        for name in features
        if name in SERIES_FEATURES.keys() - histories.columns
    }
    aggregates = {
        name: FEATURES[name]() if name in FEATURES else F.max(name) for name in features
    } | dict(custom or {})
    origin, length = col("origin"), size("run")
    entropy_columns = (
        {"tallies": _cumulative_counts()}
        if {"entropy_bits", "normalized_entropy"} & set(features)
        else {}
    )
    shifted_sum = F.aggregate(
        "run", lit(0.0), lambda acc, value: acc + (value - origin)
    )
    return (
        histories.withColumn("run", col("filled" if filled else "values"))
        .withColumns({"ranked": sort_array("run"), **series_columns})
        .transform(
            with_computed,
            origin=get("ranked", shiftright(length, 1)),
            **entropy_columns,
        )
        .withColumns(
            {"mean_rise": try_divide(shifted_sum, length), **quartiles(col("ranked"))}
        )
        .select("*", posexplode_outer("run").alias("position", "value"))
        .withColumn("rise", col("value") - origin)
        .groupBy(*SERIES_ID)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )


def _supports_shape_features(min_values: int = MIN_SHAPE_VALUES) -> Column:
    return col("varies") & (col("n") >= min_values)


def profile_eligible_series(
    histories: DataFrame,
    features: Sequence[str],
    filled: bool = True,
    min_values: int = MIN_SHAPE_VALUES,
) -> DataFrame:
    """Run ``compute_profile`` and keep only non-constant series with at least ``min_values`` values."""
    return (
        compute_profile(histories, ["n", "varies", *features], filled)
        .filter(_supports_shape_features(min_values))
        .select(*SERIES_ID, *features)
    )


def build_feature_table(
    histories: DataFrame,
    shape_features: Sequence[str] = SHAPE_FEATURES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build one wide row of features per series. ``shape_features`` are null for short or constant series, never NaN."""
    profile_df = compute_profile(
        histories, ["n", "varies", *LEVEL_FEATURES, *shape_features, *extra]
    )
    is_eligible = _supports_shape_features()
    shape_columns = [
        when(is_eligible & ~isnan(name), col(name)).alias(name)
        for name in shape_features
    ]
    return profile_df.select(*SERIES_ID, *LEVEL_FEATURES, *shape_columns, *extra)


def seasonality(histories: DataFrame) -> DataFrame:
    """Return one row per series and lag, with the autocorrelation and whether it indicates seasonality."""

    def build_lag_struct(lag: int) -> Column:
        acf = col(f"acf{lag}")
        return struct(
            lit(lag).alias("lag_days"),
            greatest(col("n") - lag, lit(0)).alias("pairs"),
            acf.alias("acf"),
            (lit(lag > 1) & (F.abs(acf) > SEASONAL_ACF_THRESHOLD)).alias("seasonal"),
        )

    profile_df = compute_profile(histories, ["n", *[f"acf{lag}" for lag in LAGS]])
    return profile_df.select(*SERIES_ID, inline(array(*map(build_lag_struct, LAGS))))
