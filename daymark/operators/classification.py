"""Classify series by predictability based on their features, and select matching model parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    format_string,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from daymark.frames import with_computed
from daymark.functions.numbers import finite_or_null
from daymark.operators.catalog import SERIES_ID, with_canonical_names
from daymark.operators.changepoints import (
    find_changepoint_positions,
    changepoint_positions_to_dates,
)
from daymark.operators.daily import MIN_MODEL_DAYS, join_by_series
from daymark.operators.features import (
    LEVEL_FEATURES,
    SEASONAL_ACF_THRESHOLD,
    SHAPE_FEATURES,
    build_feature_table,
    compute_profile,
)
from daymark.operators.skew import top_n_per_key
from daymark.session import materialize

CATEGORIES = ("Predictable", "Low Predictability", "Not Suitable")
PREDICTABLE, LOW, NOT_SUITABLE = CATEGORIES

SEASON_LAGS = {"weekly": 7, "monthly": 30, "quarterly": 90}
SHORT_SEASONS = ("weekly", "monthly")

# (moderate, high) thresholds for each concern, in reporting order.
CONCERN_THRESHOLDS = {
    "noise": (0.1, 0.3),
    "skew": (1, 2),
    "tails": (4, 5),
    "variability": (0.5, 1),
    "outliers": (0.1, 0.2),
    "changepoints": (2, 5),
}
NOISE_CONCERNS = ("noise", "skew", "tails", "variability")

DETECTOR_FEATURES = ("acf7", "acf30", "acf90", "outlier_ratio", "changepoint_count")
SIGNAL_FEATURES = (
    "skewness",
    "kurtosis",
    "iqr",
    "stability",
    "acf1",
    "persistence",
    "zero_crossings",
)
MODEL_PARAMETERS = (
    *SEASON_LAGS,
    "changepoints",
    "changepoint_prior_scale",
    "seasonality_prior_scale",
    "interval_width",
)


def build_filled_profiles(
    histories: DataFrame, features: Sequence[str] = SIGNAL_FEATURES + DETECTOR_FEATURES
) -> DataFrame:
    """Compute the features required by ``classify`` from each gap-filled series."""
    return build_feature_table(histories, features, extra=["varies", "has_infinite"])


def build_unfilled_profiles(histories: DataFrame) -> DataFrame:
    """Like ``build_filled_profiles``, but detect seasonality, outliers and changepoints on observed days only."""
    histories = materialize(histories)
    detector_features = compute_profile(histories, DETECTOR_FEATURES, filled=False)
    return build_filled_profiles(histories, SIGNAL_FEATURES).join(
        detector_features, SERIES_ID
    )


def _concern_measures() -> dict[str, Column]:
    return {
        "noise": try_divide("zero_crossings", "data_points"),
        "skew": F.abs("skewness"),
        "tails": col("kurtosis"),
        "variability": try_divide("iqr", F.abs("mean")),
        "outliers": col("outlier_ratio"),
        "changepoints": col("changepoint_count"),
    }


def _case_when(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    (condition, value), *rest = cases
    return reduce(
        lambda acc, case: acc.when(*case), rest, when(condition, value)
    ).otherwise(otherwise)


def _holds(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def season_names(seasons: Iterable[str]) -> Column:
    """Return an array of the names in ``seasons`` whose flag column is true."""
    return array_compact(array(*[when(col(season), season) for season in seasons]))


def format_seasons(seasons: Iterable[str]) -> Column:
    """Format the flagged ``seasons`` as a comma-separated string, or "None" if there are none."""
    return coalesce(
        nullif(array_join(season_names(seasons), ", "), lit("")), lit("None")
    )


def _classification_reason(seasons: Sequence[str]) -> Column:
    detected_seasons = array_join(season_names(seasons), " and ")
    signals = format_string(
        "day-to-day autocorrelation %.2f, stability %.2f, memory %s, %d of 4 noise indicators",
        "acf1",
        "stability",
        coalesce(
            concat(col("persistence").cast("string"), lit(" d")), lit("beyond measure")
        ),
        "noise_indicators",
    )
    too_short_reason = format_string(
        f"Only %d days have a value; {MIN_MODEL_DAYS} are needed", "data_points"
    )
    reasons = {
        "gate": when(
            col("has_infinite"), "The history contains an infinite value"
        ).otherwise(too_short_reason),
        "constant": lit("The value never changes"),
        "outliers": format_string(
            "Outliers make up %.1f%% of the values", col("outlier_ratio") * 100
        ),
        "changepoints": format_string(
            "The series breaks %d times", "changepoint_count"
        ),
        "seasonal": format_string("A clear %s pattern: %s", detected_seasons, signals),
        "strong": format_string("Steady and close to its own past: %s", signals),
        "moderate": format_string(
            "Fairly steady, with some tie to its past: %s", signals
        ),
        "low_autocorrelation": format_string(
            "One day says little about the next: %s", signals
        ),
        "weak_seasonal": format_string(
            "A %s pattern, but a faint or noisy one: %s", detected_seasons, signals
        ),
    }
    cases = [(col("rule") == rule, reason) for rule, reason in reasons.items()]
    return _case_when(cases, format_string("No clear pattern: %s", signals))


def classify(
    profiles: DataFrame,
    seasons: Sequence[str] = tuple(SEASON_LAGS),
    trust_memory: bool = True,
) -> DataFrame:
    """Add seasonality flags, ``noise_indicators``, the first matching ``rule``, and its ``category`` and ``reason``.

    With ``trust_memory``, high persistence promotes a moderately stable series to Predictable.
    """
    acf1 = col("acf1")
    stability = col("stability")
    rule = col("rule")
    is_high = {
        name: _holds(measure > CONCERN_THRESHOLDS[name][1])
        for name, measure in _concern_measures().items()
    }
    is_invalid = (col("data_points") < MIN_MODEL_DAYS) | col("has_infinite")
    is_eligible = ~is_invalid & col("varies")
    flags = {
        season: _holds(
            is_eligible & (F.abs(f"acf{SEASON_LAGS[season]}") > SEASONAL_ACF_THRESHOLD)
        )
        for season in seasons
    }
    noise_count = when(
        is_eligible, reduce(add, [is_high[name].cast("int") for name in NOISE_CONCERNS])
    )

    is_low_noise = col("noise_indicators") <= 1
    is_seasonal = reduce(or_, map(col, seasons))
    rules = [
        (is_invalid, "gate"),
        (~col("varies"), "constant"),
        (is_high["outliers"], "outliers"),
        (is_high["changepoints"], "changepoints"),
        (is_seasonal & is_low_noise & (acf1 > 0.3), "seasonal"),
        ((acf1 > 0.5) & (stability > 0.7), "strong"),
        ((acf1 > 0.2) & (stability > 0.5), "moderate"),
        (acf1 < 0.2, "low_autocorrelation"),
        (is_seasonal, "weak_seasonal"),
    ]
    is_persistent = lit(trust_memory) & (col("persistence") > 10)
    categories = [
        (rule.isin("gate", "constant", "outliers", "changepoints"), NOT_SUITABLE),
        (
            is_low_noise
            & (
                rule.isin("seasonal", "strong") | ((rule == "moderate") & is_persistent)
            ),
            PREDICTABLE,
        ),
    ]
    return (
        profiles.withColumns({**flags, "noise_indicators": noise_count})
        .transform(with_computed, rule=_case_when(rules, "weak"))
        .withColumns(
            {
                "category": _case_when(categories, LOW),
                "reason": _classification_reason(seasons),
            }
        )
    )


def is_forecastable() -> Column:
    """Return a predicate matching classified series that are suitable for forecasting."""
    return col("category") != NOT_SUITABLE


def select_model_parameters(histories: DataFrame) -> DataFrame:
    """Return each series with its history, features, class and selected ``MODEL_PARAMETERS``.

    Predictable series use their detected seasonalities and changepoints, with a more flexible trend at higher
    stability. All others use only a strongly regularized trend. ``changepoint_days`` holds the changepoints as dates.
    """
    histories = materialize(
        histories.withColumn("breaks", find_changepoint_positions(col("filled")))
    )
    is_predictable = col("category") == PREDICTABLE
    stability = col("stability")
    n_changepoints = col("changepoint_count")
    date_pairs = transform(
        changepoint_positions_to_dates(col("breaks")),
        lambda cp: array(cp["previous_day"], cp["changepoint"]),
    )
    changepoint_days = sort_array(array_distinct(array_compact(flatten(date_pairs))))
    prior_scale_cases = [
        (is_predictable & (stability > 0.7) & (n_changepoints <= 2), 0.3),
        (is_predictable & (stability > 0.5) & (n_changepoints <= 3), 0.15),
    ]
    parameters = {
        **{season: is_predictable & col(season) for season in SEASON_LAGS},
        "changepoint_days": coalesce(changepoint_days, array()),
        "changepoint_prior_scale": _case_when(prior_scale_cases, 0.1),
        "seasonality_prior_scale": _case_when(
            [(~is_predictable, 1.0), (col("acf1") > 0.5, 6.0)], 10.0
        ),
        "interval_width": when(is_predictable, 0.95),
    }
    profiles = build_filled_profiles(
        histories.withColumn("changepoint_count", size("breaks.starts")), SHAPE_FEATURES
    )
    return (
        join_by_series(classify(profiles), histories.drop("has_infinite"), histories)
        .withColumn("breaks", when(is_predictable, col("breaks")))
        .withColumns(parameters)
        .withColumn(
            "changepoints",
            array_join(col("changepoint_days").cast("array<string>"), ","),
        )
        .drop("filled", "breaks")
    )


def build_audit_metadata(parameters: DataFrame) -> DataFrame:
    """Keep forecastable series and add ``metadata``: their features, class and model parameters as strict JSON."""
    dtypes = dict(parameters.dtypes)

    def build_section(columns: Iterable[str]) -> Column:
        return struct(
            *[
                finite_or_null(col(c)).alias(c) if dtypes[c] == "double" else c
                for c in columns
            ]
        )

    document = struct(
        build_section([*SERIES_ID, *LEVEL_FEATURES, *SHAPE_FEATURES]).alias("features"),
        build_section(["category", "reason"]).alias("classification"),
        build_section([*SERIES_ID, "category", *MODEL_PARAMETERS]).alias(
            "model_params"
        ),
    )
    metadata = to_json(document, {"ignoreNullFields": "false"})
    return parameters.filter(is_forecastable()).withColumn("metadata", metadata)


def explain_classes(classified: DataFrame, max_concerns: int = 3) -> DataFrame:
    """Summarize each forecastable series with signal strength bands and up to ``max_concerns`` concerns."""

    def to_band(
        name: str, moderate: float, high: float, high_label: str = "high"
    ) -> Column:
        measure = col(name)
        return (
            when(measure > high, high_label)
            .when(measure > moderate, "moderate")
            .when(measure.isNotNull(), "low")
        )

    concern_labels = [
        when(measure > CONCERN_THRESHOLDS[name][1], f"{name}:high").when(
            measure > CONCERN_THRESHOLDS[name][0], f"{name}:moderate"
        )
        for name, measure in _concern_measures().items()
    ]
    return classified.filter(is_forecastable()).select(
        *SERIES_ID,
        "category",
        to_band("acf1", 0.2, 0.5, high_label="strong").alias("acf_band"),
        to_band("persistence", 5, 10).alias("persistence_band"),
        to_band("stability", 0.5, 0.7).alias("stability_band"),
        array_join(
            F.slice(array_compact(array(*concern_labels)), 1, max_concerns), ","
        ).alias("concerns"),
    )


def class_distribution(classified: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count the total and seasonal series in each class, optionally grouped by the ``per`` columns."""
    series_count = col("series")
    seasonal_count = col("seasonal_series")
    counts = classified.groupBy(*per, "category").agg(
        F.count("*").alias("series"),
        count_if("weekly").alias("weekly_series"),
        count_if("monthly").alias("monthly_series"),
        count_if(col("weekly") | col("monthly")).alias("seasonal_series"),
    )
    # There are only three classes, so each window partition has at most three rows.
    series_pct = 100 * series_count / F.sum(series_count).over(Window.partitionBy(*per))
    return counts.select(
        *per,
        "category",
        series_count,
        series_pct.alias("series_pct"),
        "weekly_series",
        "monthly_series",
        seasonal_count,
        (100 * seasonal_count / series_count).alias("seasonal_pct"),
    )


def top_series_per_class(
    classified: DataFrame, catalog: DataFrame, count: int = 50
) -> DataFrame:
    """Return the first ``count`` series by id in each class, with their names and seasonalities."""
    top_series = top_n_per_key(classified, ["category"], SERIES_ID, count)
    return top_series.join(with_canonical_names(catalog), SERIES_ID, "left").select(
        "category",
        "position",
        *SERIES_ID,
        col("job").alias("job_id"),
        "metric_name",
        "labels",
        format_seasons(SHORT_SEASONS).alias("seasonality"),
        "data_points",
    )
