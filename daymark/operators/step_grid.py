"""Forecast each configuration's series on its own time grid, so that models can learn intraday seasonality.

Steps are ``history_step_hours`` apart, starting at midnight on the first day of the history window. Only weekday
steps are used. All times in this module are whole hours since the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    date_from_unix_date,
    isnan,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    unix_micros,
    when,
)

from daymark.clock import HOUR
from daymark.frames import with_computed
from daymark.functions.calendar import is_weekday, to_micros, weekday_at, weekday_number
from daymark.functions.numbers import floor_div, is_infinite
from daymark.operators.catalog import SERIES_ID
from daymark.operators.daily import repartition_by_series
from daymark.operators.forecast_configs import filter_selected_points
from daymark.operators.forecasting import split_horizon, with_model_fit
from daymark.operators.skew import join_lookup

GRID_SETTINGS = ("history_start", "history_end", "history_step_hours")
HOURS_PER_DAY = 24
_KEYS = ["config_id", *SERIES_ID]


def _day_start_hour(day: Column) -> Column:
    return unix_date(day).cast("bigint") * HOURS_PER_DAY


def _epoch_hour_to_date(hour: Column) -> Column:
    return date_from_unix_date(floor_div(hour, HOURS_PER_DAY).cast("int"))


def _ceil_to_step(hour: Column) -> Column:
    """Round an epoch hour up to the nearest step of the row's grid."""
    return hour + pmod(
        _day_start_hour(col("history_start")) - hour, "history_step_hours"
    )


def observed_steps(
    configs: DataFrame, selection: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the latest ``value`` per configuration, series and non-empty ``step`` in the history window.

    A step covers the time since the previous step. All grids use whole hours, so points are first downsampled to
    one per series and hour, once for all configurations. This bounds rows per series by time range, not point count.
    """
    ts_micros = unix_micros("metric_timestamp")
    value = col("metric_value")
    step = col("step")
    hourly_points = (
        filter_selected_points(
            configs, selection, points, lead_hours=col("history_step_hours")
        )
        .filter(~isnan(value))
        .groupBy(*SERIES_ID, (-floor_div(-ts_micros, to_micros(HOUR))).alias("hour"))
        .agg(max_by(value, ts_micros).alias("value"))
    )
    in_window = (step >= _day_start_hour(col("history_start"))) & (
        step < _day_start_hour(col("history_end")) + HOURS_PER_DAY
    )
    return (
        repartition_by_series(hourly_points)
        .join(selection.filter(col("history_step_hours") >= 1), SERIES_ID)
        .withColumn("step", _ceil_to_step(col("hour")))
        .filter(in_window & is_weekday(_epoch_hour_to_date(step)))
        .groupBy(*_KEYS, step)
        .agg(max_by("value", "hour").alias("value"))
    )


def _future_steps(day: Column, num_weekdays: Column) -> Column:
    """Return the grid steps on the ``num_weekdays`` weekdays after ``day``."""
    start = _ceil_to_step(_day_start_hour(day) + HOURS_PER_DAY)
    end = (
        _day_start_hour(weekday_at(weekday_number(day) + num_weekdays))
        + HOURS_PER_DAY
        - 1
    )
    steps = when(start <= end, sequence(start, end, "history_step_hours")).otherwise(
        array()
    )
    return F.filter(steps, lambda step: is_weekday(_epoch_hour_to_date(step)))


def fit_step_models(
    configs: DataFrame, steps: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Fit a model to the output of ``observed_steps`` for each configuration, series and horizon slice.

    ``future`` is in fractional days.
    """

    def hours_to_days(hours: Column) -> Column:
        return transform(hours, lambda hour: hour / HOURS_PER_DAY)

    series = steps.groupBy(*_KEYS).agg(
        sort_array(collect_list(struct("step", "value"))).alias("observed"),
        (~bool_or(is_infinite(col("value")))).alias("usable"),
        count("*").alias("observed_steps"),
        F.max("step").alias("last_step"),
        max_by("value", "step").alias("last_value"),
    )
    config_cols = (
        "config_id",
        "model",
        *GRID_SETTINGS,
        "forecast_horizon_days",
        "min_history_points",
        *passthrough_cols,
    )
    model_inputs = with_computed(
        join_lookup(series, configs.select(*config_cols), ["config_id"], SERIES_ID),
        days=hours_to_days(col("observed.step")),
        values=col("observed.value"),
    )
    slices = split_horizon(
        model_inputs,
        _epoch_hour_to_date(col("last_step")),
        HOURS_PER_DAY / col("history_step_hours"),
    )
    slices = with_computed(
        slices,
        future=hours_to_days(_future_steps(col("slice_after"), col("slice_days"))),
    )
    use_daily_seasonality = (col("history_step_hours") < HOURS_PER_DAY) & col(
        "model.daily_seasonality"
    )
    metadata_cols = "history_step_hours", "observed_steps", "last_value", "days_before"
    return with_model_fit(slices, use_daily_seasonality).select(
        *_KEYS, *metadata_cols, *passthrough_cols, "future", "fit"
    )
