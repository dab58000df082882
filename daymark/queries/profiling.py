"""Preprocess and profile the full history of each time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymark.models import signals
from daymark.operators import daily, features, outliers, significance
from daymark.operators.catalog import SERIES_ID
from daymark.operators.changepoints import changepoints, rolling_variances
from daymark.operators.clustering import cluster_by_outliers, cluster_summary
from daymark.operators.cooccurrence import find_correlated_pairs
from daymark.plans.assess import compute_features
from daymark.queries.snapshot import create_job_context
from daymark.sources.tables import read_table


def _read_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_points")


def _read_observed_days(spark: SparkSession, folder: str) -> DataFrame:
    return daily.observed_days(_read_points(spark, folder))


def _read_histories(spark: SparkSession, folder: str) -> DataFrame:
    return daily.histories(daily.finite_points(_read_points(spark, folder)))


def daily_values(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate points to one row per series and day, keeping the latest finite value."""
    return daily.aggregate_daily(_read_points(spark, folder)).select(
        *SERIES_ID, "day", "points", "last_ts", "value"
    )


def business_day_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to weekdays, interpolating missing values."""
    return daily.resample_to_weekdays(
        _read_observed_days(spark, folder)
    ).withColumnRenamed("value", "y")


def regularize_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to daily frequency with forward, backward, linear and mean fills."""
    return daily.fill_gaps_all_methods(_read_observed_days(spark, folder))


def series_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each series has enough valid history for modelling, and report the reason if not."""
    return daily.check_eligibility(
        read_table(spark, folder, "metric_catalog"), _read_points(spark, folder)
    )


def series_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-series z-scores of daily values so that series of different scales can be compared."""
    return daily.with_zscores(_read_observed_days(spark, folder))


def series_basic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each series."""
    feature_names = [
        "n",
        "mean",
        "std",
        "variance",
        "min_value",
        "max_value",
        "value_range",
        "cv",
        "variance_stability",
    ]
    return features.compute_profile(
        _read_histories(spark, folder), feature_names, filled=False
    )


def series_shape_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute skewness, kurtosis, dispersion, stability and slope for each eligible series."""
    feature_names = [
        "skewness",
        "kurtosis",
        "iqr",
        "mad",
        "stability",
        "slope",
        "trend_strength",
    ]
    return features.profile_eligible_series(
        _read_histories(spark, folder), feature_names
    )


def series_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Shannon entropy of each series' value distribution."""
    return features.compute_profile(
        _read_histories(spark, folder),
        ["n", "distinct_values", "entropy_bits", "normalized_entropy"],
    )


def seasonality_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' autocorrelation at daily, weekly, monthly, quarterly and yearly lags."""
    return features.seasonality(_read_histories(spark, folder))


def autocorrelation_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first lag, in days, at which each eligible series' autocorrelation drops below 1/e."""
    return features.profile_eligible_series(
        _read_histories(spark, folder), ["n", "persistence"]
    )


def turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count each series' zero crossings, local maxima and minima, and prominent peaks."""
    return features.compute_profile(
        _read_histories(spark, folder),
        ["zero_crossings", "local_maxima", "local_minima", "peaks"],
    )


def series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide per-series feature table used for classification and model parameter selection."""
    return features.build_feature_table(_read_histories(spark, folder))


def custom_series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' built-in stability feature and four custom features defined as Python functions."""
    custom_features = [
        {
            "name": "daily_change",
            "function": signals.median_change,
            "parameters": {"lag": 1},
        },
        {
            "name": "weekly_change",
            "function": signals.median_change,
            "parameters": {"lag": 7},
        },
        {"name": "max_drawdown", "function": signals.max_drawdown},
        {"name": "geometric_mean", "function": signals.geometric_mean},
    ]
    return compute_features(
        create_job_context(spark, folder), ["stability"], custom_features
    ).rows.drop("error")


def trend_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each series and report its goodness of fit and significance."""
    return significance.fit_linear_trends(_read_histories(spark, folder))


def stationarity_adf(spark: SparkSession, folder: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series."""
    return significance.run_adf_tests(_read_histories(spark, folder))


def stationarity_kpss(spark: SparkSession, folder: str) -> DataFrame:
    """Run the KPSS test for stationarity around a linear trend on each series."""
    return significance.run_kpss_tests(_read_histories(spark, folder))


def rolling_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling variance for each series and day."""
    return rolling_variances(_read_histories(spark, folder))


def changepoint_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Detect changepoints in each series and return their dates."""
    return changepoints(_read_histories(spark, folder))


def outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which each series falls outside its IQR fences."""
    return outliers.find_outlier_days(_read_histories(spark, folder))


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate outlier fences per metric across all jobs and count the points outside them."""
    return outliers.estimate_metric_fences(
        _read_points(spark, folder), read_table(spark, folder, "metric_catalog")
    )


def outlier_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a job has more outlying series than expected by chance, and the series to investigate first."""
    return outliers.detect_incident_days(_read_histories(spark, folder))


def outlier_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of series within a job whose outlier days are correlated."""
    outlier_day_sets = outliers.collect_outlier_days(_read_histories(spark, folder))
    return find_correlated_pairs(
        outlier_day_sets, outliers.job_day_counts(_read_points(spark, folder))
    )


def outlier_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group each job's series into up to five clusters by outlier timing."""
    outlier_day_sets = outliers.collect_outlier_days(_read_histories(spark, folder))
    return cluster_by_outliers(
        outlier_day_sets, outliers.job_day_counts(_read_points(spark, folder))
    )


def outlier_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each cluster's size and outliers, and identify the series to investigate first."""
    return cluster_summary(outlier_clusters(spark, folder))
