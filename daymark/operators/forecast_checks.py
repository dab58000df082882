"""Evaluate forecasts against actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    max_by,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from daymark.clock import DAY, start_of_day
from daymark.operators.catalog import SERIES_ID, join_series
from daymark.operators.daily import finite_points, filter_points_since
from daymark.operators.forecasting import BANDS

CHECK_STATUSES = ("inside", "above", "below", "missing")


def compare_with_actuals(
    forecasts: DataFrame, points: DataFrame, today: date
) -> DataFrame:
    """Return each forecast day up to ``today`` with its ``actual`` value, ``error`` and one of ``CHECK_STATUSES``.

    The actual is the day's latest finite value. Days without one are marked "missing" and are not imputed. Only
    points of forecasted series, from the earliest forecast day onwards, are shuffled.
    """
    actual = col("actual")
    days_ahead = zeroifnull("days_before") + col("pos") + 1
    exploded_days = posexplode(arrays_zip("future", *BANDS))
    forecast_days_df = (
        forecasts.select(
            "config_id", *SERIES_ID, "baseline", "days_before", exploded_days
        )
        .withColumns(
            {"day": date_from_unix_date("col.future"), "days_ahead": days_ahead}
        )
        .withColumns({band: col("col")[band] for band in BANDS})
        .filter(col("day") <= lit(today))
    )
    recent_df = filter_points_since(
        points, forecast_days_df.agg(F.min("day")).first()[0] or today
    )
    in_range_df = recent_df.filter(
        col("metric_timestamp") < lit(start_of_day(today + DAY))
    )
    matched_df = join_series(
        finite_points(in_range_df), forecasts.select(*SERIES_ID).distinct(), "left_semi"
    )
    actuals_df = matched_df.groupBy(*SERIES_ID, "day").agg(
        max_by("metric_value", "metric_timestamp").alias("actual")
    )
    status = (
        when(actual.isNull(), "missing")
        .when(actual > col("yhat_upper"), "above")
        .when(actual < col("yhat_lower"), "below")
        .otherwise("inside")
    )
    check_columns = (actual - col("yhat")).alias("error"), status.alias("verdict")
    joined_df = forecast_days_df.join(actuals_df, [*SERIES_ID, "day"], "left")
    return joined_df.select(
        "config_id",
        *SERIES_ID,
        "day",
        "days_ahead",
        "baseline",
        actual,
        *BANDS,
        *check_columns,
    )


def accuracy_by_config(check_results: DataFrame) -> DataFrame:
    """Count days by status per configuration, with interval coverage and forecast and baseline MAE over days with data."""
    status = col("verdict")
    return check_results.groupBy("config_id").agg(
        *[count_if(status == name).alias(name) for name in CHECK_STATUSES],
        try_divide(count_if(status == "inside"), count("actual")).alias("share_inside"),
        avg(F.abs("error")).alias("forecast_mae"),
        avg(F.abs(col("actual") - col("baseline"))).alias("baseline_mae"),
    )
