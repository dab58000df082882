"""Walk-forward validation: refit each model on an expanding window, forecast the next days, and score the errors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    nanvl,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from daymark.functions.numbers import floor_div
from daymark.operators.catalog import SERIES_ID
from daymark.operators.classification import (
    LOW,
    NOT_SUITABLE,
    PREDICTABLE,
    SHORT_SEASONS,
    season_names,
)
from daymark.operators.daily import finite_points, join_by_series
from daymark.operators.features import SEASONAL_ACF_THRESHOLD, compute_profile
from daymark.operators.forecasting import arima_fit, trend_fit

MODELS = ("trend", "arima")
ERROR_METRICS = ("mape", "rmse", "mae")
# Autocorrelation lag and minimum number of daily values required to detect each seasonality.
SEASON_RULES = {"weekly": (7, 0), "monthly": (30, 0), "yearly": (365, 730)}
# Initial changepoint_prior_scale, seasonality_prior_scale and interval_width for each class.
RECOMMENDED_SETTINGS = {
    PREDICTABLE: (0.5, 10.0, 0.8),
    LOW: (0.05, 0.01, 0.95),
    NOT_SUITABLE: (0.1, 0.01, 0.95),
}


@dataclass(frozen=True)
class Folds:
    """Configuration for ``count`` expanding-window folds of ``horizon`` test days each.

    The first fold trains on ``min_train`` days, and the last tests on the end of the series.
    """

    count: int = 5
    horizon: int = 14
    min_train: int = 60

    @property
    def min_values(self) -> int:
        """Minimum number of observed days required to backtest a series."""
        return max(self.min_train, self.horizon * (self.count + 1))

    def split(self, series: DataFrame, length: Column) -> DataFrame:
        """Explode each series into one row per ``fold`` with ``train_days``, dropping those too short for all folds."""
        max_offset = length - self.min_train - self.horizon
        train_days = self.min_train + floor_div(
            col("fold") * max_offset, max(self.count - 1, 1)
        )
        return (
            series.filter(length >= self.min_train + self.horizon * self.count)
            .withColumn("fold", explode(sequence(lit(0), lit(self.count - 1))))
            .withColumn("train_days", train_days.cast("int"))
        )


def fold_dates(points: DataFrame, folds: Folds = Folds()) -> DataFrame:
    """Return the training and test date ranges for each series and fold."""
    start = col("train_start")
    train_days = col("train_days")
    spans = (
        finite_points(points)
        .groupBy(*SERIES_ID)
        .agg(F.min("day").alias("train_start"), F.max("day").alias("end"))
    )
    return folds.split(spans, datediff("end", start) + 1).select(
        *SERIES_ID,
        "fold",
        train_days,
        start,
        date_add(start, train_days - 1).alias("train_end"),
        date_add(start, train_days).alias("test_start"),
        date_add(start, train_days + (folds.horizon - 1)).alias("test_end"),
    )


def filter_testable_series(histories: DataFrame, folds: Folds = Folds()) -> DataFrame:
    """Keep the histories with enough observed days and no infinite values."""
    return histories.filter(~col("has_infinite") & (size("days") >= folds.min_values))


def seasonal_profile(
    series: DataFrame, seasons: Sequence[str], features: Sequence[str] = ("mean",)
) -> DataFrame:
    """Compute ``features`` and a detection flag for each of ``seasons``, using only observed days."""
    profiles = compute_profile(
        series,
        ["n", *features, *[f"acf{SEASON_RULES[name][0]}" for name in seasons]],
        filled=False,
    )

    def is_seasonal(lag: int, min_values: int) -> Column:
        return (F.abs(f"acf{lag}") > SEASONAL_ACF_THRESHOLD) & (col("n") >= min_values)

    return profiles.select(
        *SERIES_ID,
        *features,
        *[is_seasonal(*SEASON_RULES[name]).alias(name) for name in seasons],
    )


def _get_season_columns(df: DataFrame) -> list[str]:
    return [name for name in SEASON_RULES if name in df.columns]


def fold_predictions(
    histories: DataFrame,
    folds: Folds = Folds(),
    models: Sequence[str] = MODELS,
    seasons: Sequence[str] = SHORT_SEASONS,
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` value for each series, model, fold and test ``day``.

    Folds are sliced in Spark before fitting, so test data cannot leak into a model. If a fit fails numerically,
    the fold repeats its last training value and is flagged as a ``fallback``. ``histories`` is read twice and
    should be materialized.
    """
    train_days = col("train_days")
    values = col("values")
    test_start = col("first_day") + col("train_days")
    series = filter_testable_series(histories, folds)
    filled = series.select(*SERIES_ID, get("days", 0).alias("first_day"), "filled")
    profiled = join_by_series(filled, seasonal_profile(series, seasons), histories)
    splits = folds.split(profiled, size("filled")).withColumns(
        {
            "days": sequence("first_day", test_start - 1),
            "values": F.slice("filled", 1, train_days),
            "future": sequence(test_start, test_start + (folds.horizon - 1)),
            "actual": F.slice("filled", train_days + 1, folds.horizon),
        }
    )
    fits = {
        "trend": trend_fit(values, seasons=season_names(seasons)),
        "arima": arima_fit(values),
    }
    fitted = splits.withColumns({model: fits[model]["yhat"] for model in models})
    base_cols = [*SERIES_ID, *seasons, "mean", "fold"]
    naive_forecast = array_repeat(element_at(values, -1), folds.horizon)
    model_structs = [
        struct(
            lit(m).alias("model"),
            isnull(m).alias("fallback"),
            coalesce(m, naive_forecast).alias("predicted"),
        )
        for m in models
    ]
    return (
        fitted.select(*base_cols, "future", "actual", inline(array(*model_structs)))
        .select(
            *base_cols,
            "model",
            "fallback",
            inline(arrays_zip("future", "actual", "predicted")),
        )
        .withColumn("day", date_from_unix_date("future"))
        .drop("future")
    )


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of fold errors per series and model.

    Folds containing an actual value of 0 are not scored.
    """
    keys = [*SERIES_ID, "model", *_get_season_columns(predictions)]
    error = col("actual") - col("predicted")
    fold_metrics = {
        "mape": 100 * avg(F.abs(try_divide(error, col("actual")))),
        "rmse": greatest(sqrt(avg(error * error)), avg(F.abs(error))),
        "mae": avg(F.abs(error)),
    }
    is_scorable = bool_and(col("actual") != 0)
    passthrough_aggs = [F.max(name).alias(name) for name in ("mean", "fallback")]
    return (
        predictions.groupBy(*keys, "fold")
        .agg(
            *passthrough_aggs,
            *[
                when(is_scorable, fold_metrics[name]).alias(name)
                for name in ERROR_METRICS
            ],
        )
        .groupBy(*keys)
        .agg(
            F.count("mape").cast("int").alias("folds_scored"),
            *[avg(name).alias(name) for name in ERROR_METRICS],
            *[stddev_pop(name).alias(f"{name}_std") for name in ERROR_METRICS],
            F.max("mean").alias("mean"),
            count_if("fallback").alias("fallback_folds"),
        )
    )


def count_model_wins(model_scores: DataFrame, margin: float = 1.0) -> DataFrame:
    """Count, per job, the series on which each model's MAPE is lower by at least ``margin`` percentage points."""
    trend_mape, arima_mape = (
        F.max(when(col("model") == model, col("mape"))) for model in MODELS
    )
    mape_diff = col("trend_lead")
    return (
        model_scores.groupBy(*SERIES_ID)
        .agg(nanvl(arima_mape - trend_mape, lit(0.0)).alias("trend_lead"))
        .filter(mape_diff.isNotNull())
        .groupBy("job_idx")
        .agg(
            F.count("*").alias("compared"),
            count_if(mape_diff >= margin).alias("trend_wins"),
            count_if(mape_diff <= -margin).alias("arima_wins"),
            count_if(F.abs(mape_diff) < margin).alias("ties"),
        )
    )


def with_class(model_scores: DataFrame) -> DataFrame:
    """Add ``rmse_pct`` and an error-based ``category``. Seasonal series have higher error thresholds."""
    mape, rmse_pct = col("mape"), col("rmse_pct")
    is_seasonal = size(season_names(_get_season_columns(model_scores))) > 0
    category = (
        when(rmse_pct.isNull(), NOT_SUITABLE)
        .when(
            ((mape < 30) & (rmse_pct < 50))
            | (is_seasonal & (mape < 50) & (rmse_pct < 80)),
            PREDICTABLE,
        )
        .otherwise(LOW)
    )
    relative_rmse = when(col("mean") > 0, 100 * col("rmse") / col("mean"))
    return model_scores.withColumn("rmse_pct", relative_rmse).withColumn(
        "category", category
    )


def classify_by_error(
    histories: DataFrame, folds: Folds = Folds(), models: Sequence[str] = MODELS
) -> DataFrame:
    """Backtest materialized histories and classify each series by forecast error, once per model."""
    series_models = histories.select(*SERIES_ID).withColumn(
        "model", explode(lit(list(models)))
    )
    return (
        series_models.join(
            score_predictions(fold_predictions(histories, folds, models)),
            [*SERIES_ID, "model"],
            "left",
        )
        .fillna(False, list(SHORT_SEASONS))
        .transform(with_class)
        .withColumn("scored", col("mape").isNotNull())
        .select(
            *SERIES_ID,
            "model",
            *SHORT_SEASONS,
            "scored",
            "mape",
            "rmse_pct",
            "category",
            "fallback_folds",
        )
    )


def recommended_settings(classified: DataFrame) -> DataFrame:
    """Return the recommended model settings for each class, including empty classes.

    Weekly seasonality is enabled if a fifth of the class's series have it (rounded down, at least one). Monthly
    seasonality is rarer, so one series is enough.
    """
    columns = (
        "category",
        "changepoint_prior_scale",
        "seasonality_prior_scale",
        "interval_width",
    )
    rows = [
        struct(
            *[
                lit(value).alias(name)
                for name, value in zip(columns, (category, *settings))
            ]
        )
        for category, settings in RECOMMENDED_SETTINGS.items()
    ]
    counts = classified.groupBy("category").agg(
        F.count("*").alias("series"),
        *[count_if(name).alias(f"{name}_series") for name in SHORT_SEASONS],
    )
    min_weekly_series = greatest(floor_div(col("series"), 5), lit(1))
    return (
        classified.sparkSession.tvf.inline(array(*rows))
        .join(counts, "category", "left")
        .fillna(0)
        .select(
            *counts.columns,
            (col("weekly_series") >= min_weekly_series).alias("use_weekly"),
            (col("monthly_series") >= 1).alias("use_monthly"),
            *columns[1:],
        )
    )
