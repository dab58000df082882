"""Queries that classify each series' predictability using features from its last year of history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, when

from daymark.operators import classification as ops
from daymark.operators.catalog import SERIES_ID
from daymark.plans.forecast import save_metadata
from daymark.queries.snapshot import create_job_context, read_last_year_histories
from daymark.sources.tables import read_table


def _classify_all_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return ops.classify(
        ops.build_filled_profiles(read_last_year_histories(spark, folder))
    )


def _classify_short_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return ops.classify(
        ops.build_filled_profiles(read_last_year_histories(spark, folder)),
        ops.SHORT_SEASONS,
    )


def classify_predictability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' predictability class and the rule that assigned it."""
    return _classify_all_seasons(spark, folder).select(
        *SERIES_ID, "rule", "category", "reason"
    )


def classify_weekly_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series using only weekly and monthly seasonality, including both flags and noise indicators."""
    classified_df = _classify_short_seasons(spark, folder)
    return classified_df.select(
        *SERIES_ID, *ops.SHORT_SEASONS, "noise_indicators", "rule", "category", "reason"
    )


def classify_unfilled_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series, excluding gap-filled values from seasonality, outlier and changepoint detection."""
    classified_df = ops.classify(
        ops.build_unfilled_profiles(read_last_year_histories(spark, folder)),
        ops.SHORT_SEASONS,
        trust_memory=False,
    )
    is_assessed = col("noise_indicators").isNotNull()
    detector_cols = [
        when(is_assessed, col(name)).alias(name)
        for name in ("outlier_ratio", "changepoint_count")
    ]
    return classified_df.select(
        *SERIES_ID, *ops.SHORT_SEASONS, *detector_cols, "rule", "category"
    )


def class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution and the number of seasonal series per class."""
    return ops.class_distribution(_classify_short_seasons(spark, folder))


def class_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 50 example series per class, with their catalog names, for inspection."""
    return ops.top_series_per_class(
        _classify_short_seasons(spark, folder),
        read_table(spark, folder, "metric_catalog"),
    )


def explain_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main signals and first three concerns that explain each forecastable series' class."""
    return ops.explain_classes(_classify_all_seasons(spark, folder))


def adaptive_model_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Select model parameters for each forecastable series based on its class and features."""
    parameters_df = ops.select_model_parameters(read_last_year_histories(spark, folder))
    return parameters_df.filter(ops.is_forecastable()).select(
        *SERIES_ID, "category", *ops.MODEL_PARAMETERS
    )


def save_forecast_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Write a JSON audit document per forecastable series and return it with three extracted fields."""
    return save_metadata(create_job_context(spark, folder)).rows.select(
        *SERIES_ID,
        "run_id",
        get_json_object("metadata", "$.classification.category").alias("category"),
        get_json_object("metadata", "$.features.acf1").cast("double").alias("acf1"),
        get_json_object("metadata", "$.model_params.changepoint_prior_scale")
        .cast("double")
        .alias("changepoint_prior_scale"),
        "metadata",
    )
