"""Fit one model per series, with all series in parallel.

Each operator returns *fits*: one row per series with its ``future`` days and the model output ``fit``, whose
fields are null if the series was skipped or its fit failed. ``forecast_days`` explodes fits into one row per day.
Configured horizons can be arbitrarily long, so they are split into slices, with one row per series and slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from daymark.frames import with_computed
from daymark.functions.calendar import (
    SECONDS_PER_DAY,
    next_weekdays,
    weekday_at,
    weekday_number,
)
from daymark.functions.labels import label_json, with_labels
from daymark.models.arima import (
    DEFAULT_ORDER,
    forecast_arima,
    forecast_by_order,
    simulate_paths,
)
from daymark.models.trend import forecast_trend
from daymark.models.udf import apply_per_series
from daymark.operators.catalog import POINT_KEY, SERIES_ID, with_parsed_labels
from daymark.operators.classification import SEASON_LAGS, is_forecastable, season_names
from daymark.operators.daily import (
    collect_series_arrays,
    repartition_by_series,
    estimate_num_partitions,
    resample_to_weekdays,
    full_series_window,
)
from daymark.operators.skew import max_per_key, join_lookup
from daymark.session import materialize

HORIZON = 20
ADAPTIVE_HORIZON = 90
# Approximate number of values per slice of a configured horizon: two years of weekdays.
SLICE_VALUES = 520
MIN_HISTORY = 30
FLOOR_FLEXIBILITY = 0.5
INTERVAL_WIDTH = 0.95
FORECAST_SUFFIX = "_forecast"
# Maps each published series type to its source forecast column.
FORECAST_TYPES = {"trend": "yhat", "lower": "yhat_lower", "upper": "yhat_upper"}
BANDS = tuple(FORECAST_TYPES.values())
PATHS = 100
PATH_QUANTILES = tuple(
    f"{measure}_{name}"
    for measure in ("day", "total")
    for name in ("lower", "median", "upper")
)
SOURCE_ID = ["source_job_idx", "source_metric_id"]

_BAND_FIELDS = "yhat array<double>, yhat_lower array<double>, yhat_upper array<double>"


def trend_fit(values: Column, **settings: Column) -> Column:
    """Fit the trend model on a row's ``days`` and forecast its ``future``. See ``forecast_trend`` for the settings."""
    schema = f"trend array<double>, {_BAND_FIELDS}, fit_rmse double, converged boolean"
    return apply_per_series(
        forecast_trend,
        schema,
        days=col("days"),
        values=values,
        future=col("future"),
        **settings,
    )


def arima_fit(values: Column, order: Sequence[int] = DEFAULT_ORDER) -> Column:
    """Fit an ARIMA model and forecast one step per ``future`` day. The default order uses a faster implementation."""
    kwargs = {"values": values, "horizon": size("future")}
    if tuple(order) == DEFAULT_ORDER:
        return apply_per_series(
            forecast_arima, f"ar double, ma double, {_BAND_FIELDS}", **kwargs
        )
    return apply_per_series(
        forecast_by_order,
        f"{_BAND_FIELDS}, converged boolean",
        order=lit(list(order)),
        **kwargs,
    )


def is_fitted() -> Column:
    """Return whether a row's ``fit`` contains a forecast."""
    return col("fit.yhat").isNotNull()


def _future_days(horizon: int) -> Column:
    last_day = array_max("days")
    return sequence(last_day + 1, last_day + horizon)


def _last_day() -> Column:
    return date_from_unix_date(array_max("days"))


def _future_weekdays(horizon: Column) -> Column:
    return transform(next_weekdays(_last_day(), horizon), unix_date)


def _cap() -> Column:
    max_value = array_max("values")
    return when(max_value > 0, 1.5 * max_value).otherwise(1.0)


def _values_if(condition: Column) -> Column:
    return when(condition, col("values"))


def fit_saturating_models(
    histories: DataFrame,
    flexibilities: Sequence[float] = (FLOOR_FLEXIBILITY,),
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit a non-seasonal trend bounded by 0 and ``cap`` for each series and ``flexibility``."""
    fit = trend_fit(
        _values_if(size("values") >= MIN_HISTORY),
        flexibility=col("flexibility"),
        cap=col("cap"),
        interval_width=lit(INTERVAL_WIDTH),
    )
    return (
        histories.withColumns({"future": _future_days(horizon), "cap": _cap()})
        .withColumn(
            "flexibility",
            explode(lit([float(flexibility) for flexibility in flexibilities])),
        )
        .select(*SERIES_ID, "flexibility", "cap", "future", fit.alias("fit"))
    )


def fit_arima_models(
    days: DataFrame, horizon: int = HORIZON, order: Sequence[int] = DEFAULT_ORDER
) -> DataFrame:
    """Fit an ARIMA model to each series after resampling it to weekdays."""
    fit = arima_fit(_values_if(size("values") >= MIN_HISTORY), order)
    frames = collect_series_arrays(resample_to_weekdays(days)).withColumn(
        "future", _future_weekdays(lit(horizon))
    )
    return frames.select(*SERIES_ID, "future", fit.alias("fit"))


def simulate_arima_paths(
    days: DataFrame, horizon: int = HORIZON, paths: int = PATHS, seed: int = 0
) -> DataFrame:
    """Simulate ARIMA sample paths for each series with enough history, seeded by ``seed`` and the series IDs."""
    fit = apply_per_series(
        simulate_paths,
        ", ".join(f"{name} array<double>" for name in PATH_QUANTILES),
        values=col("values"),
        horizon=lit(horizon),
        paths=lit(paths),
        seed=array(lit(seed), *SERIES_ID),
        interval_width=lit(INTERVAL_WIDTH),
    )
    frames = collect_series_arrays(resample_to_weekdays(days)).filter(
        size("values") >= MIN_HISTORY
    )
    return frames.select(
        *SERIES_ID, _future_weekdays(lit(horizon)).alias("future"), fit.alias("fit")
    )


def daily_path_quantiles(fits: DataFrame) -> DataFrame:
    """Return one row per simulated series and ``day``, with ``days_ahead`` and the ``PATH_QUANTILES`` columns."""
    simulated = fits.filter(isnull("fit.error")).select(*SERIES_ID, "future", "fit.*")
    exploded = simulated.select(
        *SERIES_ID, posexplode(arrays_zip("future", *PATH_QUANTILES))
    )
    day_cols = date_from_unix_date("col.future").alias("day"), (col("pos") + 1).alias(
        "days_ahead"
    )
    return exploded.select(*SERIES_ID, *day_cols, "col.*").drop("future")


def fit_adaptive_models(
    parameters: DataFrame, horizon: int = ADAPTIVE_HORIZON
) -> DataFrame:
    """Fit each classified series with a saturating trend and the multiplicative seasonalities in its parameters.

    Keeps the partitioning from ``select_model_parameters``, whose partition count scales with the number of points.
    """
    fit = trend_fit(
        _values_if(is_forecastable()),
        flexibility=col("changepoint_prior_scale"),
        seasons=season_names(SEASON_LAGS),
        season_scale=col("seasonality_prior_scale"),
        multiplicative=lit(True),
        cap=col("cap"),
        changepoints=transform("changepoint_days", unix_date),
        interval_width=coalesce("interval_width", lit(0.8)),
    )
    model_inputs = parameters.withColumns(
        {"future": _future_days(horizon), "cap": _cap()}
    )
    return model_inputs.withColumn("fit", fit).drop("days", "values")


def _training_frames(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per key from ``aggregate_daily`` output, with its training frame resampled to weekdays.

    The frame is null for keys with any infinite point.
    """
    days = days.select(*keys, "day", "value", "infinite_points")
    usable = ((F.sum("infinite_points") == 0) & (count("value") > 0)).alias("usable")
    valid_days = days.withColumn(
        "infinite_points", F.sum("infinite_points").over(full_series_window(keys))
    ).filter((col("infinite_points") == 0) & col("value").isNotNull())
    return (
        days.groupBy(*keys)
        .agg(usable)
        .join(
            collect_series_arrays(resample_to_weekdays(valid_days, keys), keys),
            list(keys),
            "left",
        )
    )


def _has_enough_history() -> Column:
    return col("usable") & (size("values") >= col("min_history_points"))


def with_model_fit(frames: DataFrame, within_day: Column) -> DataFrame:
    """Add ``fit`` by fitting ``model`` to each ``usable`` frame with ``min_history_points`` and a non-empty ``future``.

    Logistic growth requires non-negative values and a cap above their maximum. If no such cap is configured, one is
    derived from the data. Changepoints outside the frame's date range are ignored.
    """
    model = col("model")
    first_day = array_min("days")
    last_day = array_max("days")
    cap = when(model["cap"] > array_max("values"), model["cap"]).otherwise(_cap())
    seasonalities = {
        "daily": within_day,
        "weekly": model["weekly_seasonality"],
        "yearly": coalesce(model["yearly_seasonality"], last_day - first_day >= 730),
    }
    fit = trend_fit(
        _values_if(_has_enough_history() & (size("future") > 0)),
        seasons=season_names(list(seasonalities)),
        flexibility=model["changepoint_prior_scale"],
        changepoints=F.filter(
            model["changepoints"], lambda day: (day > first_day) & (day < last_day)
        ),
        changepoint_count=model["n_changepoints"],
        changepoint_range=model["changepoint_range"],
        season_scale=model["seasonality_prior_scale"],
        multiplicative=model["seasonality_mode"] == "multiplicative",
        cap=when((model["growth"] == "logistic") & (array_min("values") >= 0), cap),
        flat=model["growth"] == "flat",
        interval_width=model["interval_width"],
        iterations=model["iterations"],
    )
    return frames.withColumns(seasonalities).withColumn("fit", fit)


def _fit_models(
    frames: DataFrame, future: Column, *output_cols: Column | str
) -> DataFrame:
    return with_model_fit(
        frames.withColumn("future", future), within_day=lit(False)
    ).select(*output_cols, "future", "fit")


def exceeds_max_date(day: Column) -> Column:
    """Return whether ``forecast_horizon_days`` weekdays after ``day`` would exceed the maximum date (year 9999)."""
    return col("forecast_horizon_days") > weekday_number(
        lit(date.max)
    ) - weekday_number(day)


def split_horizon(
    frames: DataFrame, last_day: Column, values_per_day: Column
) -> DataFrame:
    """Explode each frame into one row per horizon slice, covering ``slice_days`` weekdays after ``slice_after``.

    ``days_before`` is the number of weekdays in earlier slices. Fitting is deterministic and cheap, so each slice is
    refitted to keep row size independent of the horizon. A frame that cannot be forecast gets one empty slice.
    """
    can_forecast = _has_enough_history() & ~exceeds_max_date(last_day)
    offset = col("days_before")
    horizon = greatest(when(can_forecast, col("forecast_horizon_days")), lit(0))
    slice_size = ceil(SLICE_VALUES / greatest(values_per_day, lit(1))).cast("int")
    slice_offsets = sequence(lit(0), greatest(horizon - 1, lit(0)), slice_size)
    return frames.withColumn("days_before", explode(slice_offsets)).withColumns(
        {
            "slice_after": weekday_at(weekday_number(last_day) + offset),
            "slice_days": least(slice_size, horizon - offset),
        }
    )


def summarize_series_fits(fits: DataFrame) -> DataFrame:
    """Aggregate slices per configuration and series, reporting whether it was fully ``fitted`` and any ``error``."""
    fitted = bool_or(is_fitted()) & (count("fit.error") == 0)
    return fits.groupBy("config_id", *SERIES_ID).agg(
        fitted.alias("fitted"), F.min("fit.error").alias("error")
    )


def configured_fits(configs: DataFrame, days: DataFrame, *extra_cols: str) -> DataFrame:
    """Fit the configured model per configuration, series and horizon slice, using ``days`` resampled to weekdays.

    Only series with data in the history window are included. ``baseline`` is the last training value, the naive
    forecast that a model should outperform.
    """
    keys = ["config_id", *SERIES_ID]
    baseline = try_element_at("values", lit(-1)).alias("baseline")
    settings = configs.select(
        "config_id", "model", "forecast_horizon_days", "min_history_points", *extra_cols
    )
    frames = join_lookup(
        _training_frames(days, keys), settings, ["config_id"], SERIES_ID
    )
    future = transform(next_weekdays(col("slice_after"), col("slice_days")), unix_date)
    return _fit_models(
        split_horizon(frames, _last_day(), lit(1)),
        future,
        *keys,
        *extra_cols,
        baseline,
        "days_before",
    )


def fit_parameter_sets(
    models: DataFrame, days: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Fit the ``model`` of each ``parameter_set`` to every series, resampled to weekdays. Assumes only a few sets."""
    parameter_sets = models.agg(collect_list(struct("parameter_set", "model"))).scalar()
    settings = {"sets": parameter_sets, "min_history_points": lit(MIN_HISTORY)}
    frames = (
        _training_frames(repartition_by_series(days), SERIES_ID)
        .withColumns(settings)
        .select("*", inline_outer("sets"))
    )
    return _fit_models(
        frames, _future_weekdays(lit(horizon)), *SERIES_ID, "parameter_set", "model"
    )


def with_forecast_stats(fits: DataFrame) -> DataFrame:
    """Return fitted rows with the forecast's mean, standard deviation, mean bounds and mean interval width."""

    def mean(values: Column) -> Column:
        return aggregate(
            values, lit(0.0), lambda acc, value: acc + value / size("future")
        )

    # Deltas from the first value, normalized by the range, are exactly 0 for a constant forecast and cannot overflow.
    yhat = col("fit.yhat")
    scaled_deltas = col("shares")
    stats = with_computed(
        fits.filter(is_fitted()),
        yhat_mean=mean(yhat),
        lower_mean=mean(col("fit.yhat_lower")),
        upper_mean=mean(col("fit.yhat_upper")),
        extent=array_max(yhat) - array_min(yhat),
    ).transform(
        with_computed,
        shares=transform(yhat, lambda value: try_divide(value - yhat[0], "extent")),
    )
    variance = (
        mean(transform(scaled_deltas, lambda delta: delta * delta))
        - mean(scaled_deltas) ** 2
    )
    stddev = col("extent") * sqrt(try_divide(variance * size(yhat), size(yhat) - 1))
    return stats.withColumns(
        {
            "yhat_std": coalesce(stddev, lit(0.0)),
            "uncertainty_width": col("upper_mean") - col("lower_mean"),
        }
    ).drop("extent", "shares")


def _epoch_days_to_timestamp(days: str) -> Column:
    """Convert days since the Unix epoch, which may be fractional, to a timestamp."""
    return timestamp_seconds(F.round(col(days) * float(SECONDS_PER_DAY)).cast("bigint"))


def _explode_forecasts(fits: DataFrame) -> DataFrame:
    fit_schema = fits.schema["fit"].dataType
    array_cols = [
        field.name for field in fit_schema if field.dataType.typeName() == "array"
    ]
    flattened = fits.filter(is_fitted()).select("*", "fit.*").drop("fit", "error")
    per_series_cols = [
        name for name in flattened.columns if name not in ("future", *array_cols)
    ]
    return flattened.select(*per_series_cols, inline(arrays_zip("future", *array_cols)))


def forecast_days(fits: DataFrame) -> DataFrame:
    """Return one row per fitted series and future ``day``, with the fields of ``fit`` as columns."""
    return (
        _explode_forecasts(fits)
        .withColumn("day", date_from_unix_date("future"))
        .drop("future")
    )


def forecast_steps(fits: DataFrame) -> DataFrame:
    """Explode fits like ``forecast_days``, but with a ``step`` timestamp instead of ``day``."""
    return (
        _explode_forecasts(fits)
        .withColumn("step", _epoch_days_to_timestamp("future"))
        .drop("future")
    )


def build_forecast_series(
    fits: DataFrame,
    catalog: DataFrame,
    precedence: Sequence[str] = (),
    types: Mapping[str, str] = FORECAST_TYPES,
) -> DataFrame:
    """Build one named series per source series and forecast type, with ``future`` and ``forecast`` arrays.

    ``fits`` must have a ``run_id`` column.
    """
    dropped_labels = ("job", "auid", "biz_date", "forecast")
    forecast_structs = [
        struct(lit(name).alias("forecast_type"), col(f"fit.{band}").alias("forecast"))
        for name, band in types.items()
    ]
    labels = with_labels(col("labels"), {"forecast_type": col("forecast_type")})
    return (
        fits.filter(is_fitted())
        .join(with_parsed_labels(catalog), SERIES_ID)
        .select("*", inline(array(*forecast_structs)))
        .select(
            concat("job_id", lit(FORECAST_SUFFIX)).alias("job"),
            "metric_name",
            label_json(labels, without=dropped_labels).alias("labels"),
            *precedence,
            *[
                col(name).alias(source_name)
                for name, source_name in zip(SERIES_ID, SOURCE_ID)
            ],
            "run_id",
            "future",
            "forecast",
        )
    )


def build_forecast_points(
    series: DataFrame, precedence: Sequence[str] = ()
) -> DataFrame:
    """Explode ``build_forecast_series`` output, with series IDs already assigned, into deduplicated points.

    Sources that differ only in dropped labels map to the same forecast series. For each day, keep the source with the
    highest ``precedence``, breaking ties by source ID. All forecast types use that source, so the bounds stay ordered.
    """
    series = materialize(series)
    num_partitions = estimate_num_partitions(
        series.sparkSession, series.agg(F.sum(size("future"))).first()[0] or 0
    )
    points = series.select(
        "*", inline(arrays_zip("future", "forecast")).alias("day", "metric_value")
    )
    partitioned = points.withColumn(
        "metric_timestamp", _epoch_days_to_timestamp("day")
    ).repartition(num_partitions, *POINT_KEY)
    return max_per_key(
        partitioned, POINT_KEY, [*precedence, *SOURCE_ID, "run_id", "metric_value"]
    )


def is_forecast_job() -> Column:
    """Return whether a catalog entry holds published forecasts, which must not be used as forecast input."""
    return col("job_id").endswith(FORECAST_SUFFIX)


def exclude_forecasts(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter out forecast points, keeping only observed ones."""
    forecast_jobs = catalog.filter(is_forecast_job()).select("job_idx").distinct()
    return join_lookup(
        points,
        forecast_jobs,
        ["job_idx"],
        ["metric_id", "metric_timestamp"],
        "left_anti",
    )
