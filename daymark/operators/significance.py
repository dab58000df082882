"""Statistical tests on each series' daily values, taken in order without filling gaps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
    size,
    try_reflect,
    when,
)

from daymark.frames import with_computed
from daymark.models.stationarity import augmented_dickey_fuller, kpss
from daymark.models.udf import apply_per_series
from daymark.operators.catalog import SERIES_ID
from daymark.operators.features import profile_eligible_series

MIN_TEST_VALUES = 84
# Critical values at the 5% significance level.
DICKEY_FULLER_CRITICAL_VALUE = -2.8616
KPSS_CRITICAL_VALUE = 0.146


def fit_linear_trends(histories: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series by observation index, with the two-sided p-value of its slope.

    The p-value is the regularized incomplete beta function at 1 - r2, computed in the JVM by Commons Math,
    which ships with Spark. P-values below 1e-8 are reported as 0.
    """
    is_perfect_fit = F.abs(1 - col("r2")) < 1e-15
    residual_ratio = greatest(1 - col("r2"), lit(0.0))
    beta_fn = [lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")]
    return (
        profile_eligible_series(
            histories, ["n", "slope", "intercept", "r2"], filled=False, min_values=3
        )
        .withColumn("r2", when(is_perfect_fit, 1.0).otherwise(col("r2")))
        .withColumn(
            "p_value",
            try_reflect(*beta_fn, residual_ratio, (col("n") - 2) / 2, lit(0.5)).cast(
                "double"
            ),
        )
        .withColumn(
            "p_value", when(col("p_value") < 1e-8, 0.0).otherwise(col("p_value"))
        )
    )


def _run_stationarity_test(
    histories: DataFrame, test_fn: Callable[..., dict | None], critical_value: float
) -> DataFrame:
    values = col("values")
    is_stationary = coalesce(col("test.statistic") < critical_value, lit(False))
    return (
        with_computed(
            histories,
            n=size(values).cast("bigint"),
            varies=array_min(values) < array_max(values),
        )
        .filter(col("varies") & (col("n") >= MIN_TEST_VALUES))
        .withColumn(
            "test",
            apply_per_series(test_fn, "lags int, statistic double", values=values),
        )
        .select(
            *SERIES_ID,
            "n",
            "test.lags",
            "test.statistic",
            is_stationary.alias("stationary"),
        )
    )


def run_adf_tests(histories: DataFrame) -> DataFrame:
    """Run the augmented Dickey-Fuller test; a series is ``stationary`` if the unit root hypothesis is rejected."""
    return _run_stationarity_test(
        histories, augmented_dickey_fuller, DICKEY_FULLER_CRITICAL_VALUE
    )


def run_kpss_tests(histories: DataFrame) -> DataFrame:
    """Run the KPSS test; a series is ``stationary`` unless stationarity around a linear trend is rejected."""
    return _run_stationarity_test(histories, kpss, KPSS_CRITICAL_VALUE)
