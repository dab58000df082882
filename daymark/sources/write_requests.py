"""Flatten producers' write requests, each a list of series with nested samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from daymark.functions.labels import NAME, label_or_empty, labels_from_pairs

_REQUEST_COLUMNS = ["request_id", "endpoint_path", "received_at"]


def requests_to_submissions(requests: DataFrame) -> DataFrame:
    """Explode requests into one unvalidated row per sample, with its position in the request and its label map."""
    series = requests.select(
        *_REQUEST_COLUMNS, posexplode("timeseries").alias("series_pos", "series")
    ).select(
        *_REQUEST_COLUMNS,
        "series_pos",
        labels_from_pairs(col("series.labels")).alias("labels"),
        "series.samples",
    )
    return series.select(
        "*", posexplode("samples").alias("sample_pos", "sample")
    ).select(
        *_REQUEST_COLUMNS,
        "series_pos",
        "sample_pos",
        label_or_empty(col("labels"), NAME).alias("metric_name"),
        "labels",
        col("sample.value").alias("value"),
        col("sample.timestamp").alias("timestamp_ms"),
        lit(None).cast("string").alias("malformed_line"),
    )
