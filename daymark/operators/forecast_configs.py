"""Resolve forecast configurations, apply default settings and select the history for each configuration."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    greatest,
    least,
    lit,
    map_keys,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from daymark.clock import CUTOFF_HOUR
from daymark.functions.calendar import business_date, midnight
from daymark.functions.json_values import as_number, as_boolean, as_text, items
from daymark.functions.numbers import finite_or_null, is_finite
from daymark.models.trend import CHANGEPOINT_RANGE, DEFAULT_COUNT, ITERATIONS
from daymark.operators.catalog import SERIES_ID, join_series, with_selector_labels
from daymark.operators.daily import HISTORY_DAYS, repartition_by_series, aggregate_daily
from daymark.operators.selectors import match_selectors, parse_selectors
from daymark.sources.documents import with_json_map

DEFAULT_SETTINGS = {
    "history_days": HISTORY_DAYS,
    "history_offset_days": 0,
    "history_step_hours": 24,
    "forecast_horizon_days": 20,
    "min_history_points": 30,
    "cutoff_hour": CUTOFF_HOUR,
}
_YEARLY_ONLY = {"yearly_seasonality": True, "weekly_seasonality": False}
# Candidate model parameter sets to compare for a series that has no configuration yet.
PARAMETER_SETS = {
    "default": _YEARLY_ONLY,
    "flexible_trend": _YEARLY_ONLY
    | {"changepoint_prior_scale": 0.5, "n_changepoints": 50},
    "rigid_trend": _YEARLY_ONLY | {"changepoint_prior_scale": 0.001},
    "strong_seasonality": _YEARLY_ONLY | {"seasonality_prior_scale": 50},
    "multiplicative": _YEARLY_ONLY
    | {"seasonality_mode": "multiplicative", "changepoint_prior_scale": 0.1},
}
_FIT_PARAMETERS = ("iterations",)


def with_model(configs: DataFrame) -> DataFrame:
    """Add a ``model`` struct parsed from ``model_params`` and ``fit_params``.

    Parameters that are missing, of the wrong type or out of range fall back to their defaults. Unrecognized parameter
    names are listed in ``ignored_settings``.
    """
    params = col("_model")

    def parse_prior_scale(name: str, default: float) -> Column:
        value = as_number(params[name])
        return when(
            (value >= 0) & is_finite(value), greatest(value, lit(1e-9))
        ).otherwise(default)

    width = as_number(params["interval_width"])
    mode = as_text(params["seasonality_mode"])
    count = as_number(params["n_changepoints"], "int")
    range_fraction = as_number(params["changepoint_range"])
    iterations = as_number(col("_fit")["iterations"], "int")
    growth = as_text(params["growth"])
    dates = transform(
        items(params["changepoints"]),
        lambda item: unix_date(as_text(item).try_cast("date")),
    )
    model = {
        "growth": when(growth.isin("logistic", "flat"), growth).otherwise("linear"),
        "cap": finite_or_null(as_number(params["cap"])),
        "changepoints": sort_array(
            array_distinct(array_compact(coalesce(dates, array())))
        ),
        "n_changepoints": when(dates.isNotNull(), 0)
        .when(count >= 0, count)
        .otherwise(DEFAULT_COUNT),
        "changepoint_range": when(
            range_fraction.between(0, 1), range_fraction
        ).otherwise(CHANGEPOINT_RANGE),
        "changepoint_prior_scale": parse_prior_scale("changepoint_prior_scale", 0.05),
        "seasonality_prior_scale": parse_prior_scale("seasonality_prior_scale", 10.0),
        "seasonality_mode": when(mode == "multiplicative", mode).otherwise("additive"),
        "daily_seasonality": coalesce(
            as_boolean(params["daily_seasonality"]), lit(True)
        ),
        "weekly_seasonality": coalesce(
            as_boolean(params["weekly_seasonality"]), lit(True)
        ),
        "yearly_seasonality": as_boolean(params["yearly_seasonality"]),
        "interval_width": when((width >= 0) & (width < 1), width).otherwise(0.8),
        "iterations": when(iterations > 0, iterations).otherwise(ITERATIONS),
    }

    def unknown_keys(map_column: str, known_keys: Collection[str]) -> Column:
        return array_except(
            coalesce(map_keys(map_column), array()), lit(sorted(known_keys))
        )

    ignored = concat(
        unknown_keys("_model", model.keys() - _FIT_PARAMETERS),
        unknown_keys("_fit", _FIT_PARAMETERS),
    )
    model_struct = struct(*[value.alias(name) for name, value in model.items()]).alias(
        "model"
    )
    parsed = with_json_map(
        with_json_map(configs, "model_params", "_model"), "fit_params", "_fit"
    )
    return parsed.select(
        *configs.columns, model_struct, sort_array(ignored).alias("ignored_settings")
    )


def build_parameter_sets(
    spark: SparkSession, sets: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Return one row per ``parameter_set``, with ``model_params`` and ``fit_params`` in the configuration format."""

    def to_struct(name: str) -> Column:
        model, fit = (
            {k: v for k, v in sets[name].items() if (k in _FIT_PARAMETERS) == is_fit}
            for is_fit in (False, True)
        )
        fields = {
            "parameter_set": name,
            "model_params": json.dumps(model),
            "fit_params": json.dumps(fit),
        }
        return struct(*[lit(value).alias(column) for column, value in fields.items()])

    return spark.tvf.inline(array(*map(to_struct, sets)))


def _clamped_date_sub(day: Column, days: Column) -> Column:
    """Subtract days, clamping to the supported date range to avoid overflow. No points exist outside that range."""
    min_day, max_day = (
        lit((bound - date(1970, 1, 1)).days) for bound in (date.min, date.max)
    )
    return date_from_unix_date(
        least(greatest(unix_date(day) - days, min_day), max_day).cast("int")
    )


def resolve_enabled_configs(
    configs: DataFrame,
    now: datetime,
    job_id: str | None = None,
    use_config_cutoff: bool = False,
    as_of: date | None = None,
) -> DataFrame:
    """Return enabled configurations, optionally for one scheduled job, with ``model``, ``matchers`` and history window.

    The window ends ``history_offset_days`` before ``business_date``, which is ``as_of`` if given and is otherwise
    derived from ``now``. All configurations share that date unless ``use_config_cutoff`` is set, in which case each
    derives it from its own cutoff hour.
    """
    enabled = configs.filter("enabled")
    if job_id is not None:
        enabled = enabled.filter(col("job_id") == job_id)
    day = col("business_date")
    offset = col("history_offset_days").cast("bigint")
    cutoff = col("cutoff_hour") if use_config_cutoff else lit(CUTOFF_HOUR)
    return parse_selectors(
        with_model(enabled.fillna(DEFAULT_SETTINGS))
        .withColumn(
            "business_date", lit(as_of) if as_of else business_date(lit(now), cutoff)
        )
        .withColumn("history_end", _clamped_date_sub(day, offset))
        .withColumn(
            "history_start", _clamped_date_sub(day, offset + col("history_days"))
        )
    )


def match_config_series(
    configs: DataFrame, catalog: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per parsed configuration and matching catalog series, with ``decided`` and ``extra_cols``."""
    pairs = match_selectors(
        with_selector_labels(catalog),
        configs.select("config_id", "matchers", *extra_cols),
        SERIES_ID,
    )
    return pairs.select("config_id", *SERIES_ID, *extra_cols, "decided")


def filter_selected_points(
    configs: DataFrame, selection: DataFrame, points: DataFrame, lead_hours: Column
) -> DataFrame:
    """Filter points to the selected series and the time range covering all windows, each starting ``lead_hours`` early.

    Both filters run before any shuffle of the points, and the time range is pushed down to the scan.
    """
    ts = col("metric_timestamp")
    start = _clamped_date_sub(col("history_start"), ceil(lead_hours / 24))
    bounds = configs.agg(
        unix_date(F.min(start)), unix_date(F.max("history_end")) + 1
    ).first()
    start_ts, end_ts = (midnight(date_from_unix_date(lit(day or 0))) for day in bounds)
    points_in_range = points.filter((ts >= start_ts) & (ts < end_ts))
    return join_series(
        points_in_range, selection.select(*SERIES_ID).distinct(), "left_semi"
    )


def aggregate_daily_in_windows(
    configs: DataFrame, selection: DataFrame, points: DataFrame
) -> DataFrame:
    """Apply ``aggregate_daily`` to each selected series within its history window, partitioned by series.

    Points are aggregated before the join, so overlapping configurations fan out daily rows rather than raw points.
    """
    return (
        repartition_by_series(
            aggregate_daily(
                filter_selected_points(configs, selection, points, lead_hours=lit(0))
            )
        )
        .join(selection, SERIES_ID)
        .filter(col("day").between(col("history_start"), col("history_end")))
    )


def compute_workloads(
    configs: DataFrame, catalog: DataFrame, points: DataFrame
) -> DataFrame:
    """Count the matching series and their points in the history window of each resolved configuration."""
    selection = match_config_series(
        configs, catalog, "history_start", "history_end"
    ).filter("decided")
    series_counts = selection.groupBy("config_id").agg(F.count("*").alias("series"))
    point_counts = (
        aggregate_daily_in_windows(configs, selection, points)
        .groupBy("config_id")
        .agg(F.sum("points").alias("points"))
    )
    return (
        configs.select(
            "config_id", "job_id", *DEFAULT_SETTINGS, "history_start", "history_end"
        )
        .join(series_counts, "config_id", "left")
        .join(point_counts, "config_id", "left")
        .fillna(0, ["series", "points"])
    )
