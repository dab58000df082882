"""Series catalog mapping a job, metric name and label set to the composite key used to store points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_entries,
    struct,
)

from daymark.frames import with_computed
from daymark.functions.labels import (
    NAME,
    contains_labels,
    label_json,
    labels_from_pairs,
    parse_label_json,
    with_labels,
)
from daymark.operators.skew import join_lookup, with_row_number
from daymark.session import materialize

SERIES_ID = ["job_idx", "metric_id"]
SERIES_NAME = ["job", "metric_name", "labels"]
POINT_KEY = [*SERIES_ID, "metric_timestamp"]


def with_parsed_labels(catalog: DataFrame) -> DataFrame:
    """Parse the catalog's ``metric_labels`` into a ``labels`` map column."""
    parsed = with_computed(
        catalog, pairs=map_entries(parse_label_json(col("metric_labels")))
    )
    labels = labels_from_pairs(coalesce("pairs", array()))
    return parsed.select(*SERIES_ID, "job_id", "metric_name", labels.alias("labels"))


def with_canonical_names(catalog: DataFrame) -> DataFrame:
    """Return series ids and names, with labels as canonical JSON to normalize whitespace and key order."""
    return with_parsed_labels(catalog).select(
        *SERIES_ID,
        col("job_id").alias("job"),
        "metric_name",
        label_json(col("labels")).alias("labels"),
    )


def with_selector_labels(catalog: DataFrame) -> DataFrame:
    """Return series ids and the full label set that selectors match against, including job and metric name."""
    labels = with_labels(
        col("labels"), {"job": col("job_id"), NAME: col("metric_name")}
    )
    return with_parsed_labels(catalog).select(*SERIES_ID, labels.alias("labels"))


def series_ids(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by series name, keeping the lowest id pair."""
    min_ids = F.min(struct(*SERIES_ID)).alias("ids")
    return (
        with_canonical_names(catalog)
        .groupBy(*SERIES_NAME)
        .agg(min_ids)
        .select(*SERIES_NAME, "ids.*")
    )


def max_id_or_zero(df: DataFrame, id_column: str) -> Column:
    """Return the maximum id, or 0 if there is none, as a scalar subquery."""
    return df.agg(coalesce(F.max(id_column), lit(0))).scalar()


def build_new_catalog_entries(new_series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build catalog rows with the next available ids for distinct series names not yet in the catalog.

    Ids are assigned in name order, so they are deterministic regardless of input partitioning.
    """
    job_state = struct("job_idx", F.max("metric_id").alias("last_id")).alias("place")
    existing_jobs = catalog.groupBy("job_idx").agg(
        job_state, explode(collect_set("job_id")).alias("job")
    )
    combined_jobs = existing_jobs.unionByName(
        new_series.select("job"), allowMissingColumns=True
    )
    min_job_state = F.min("place").alias("place")
    max_job_idx = F.max("job_idx").alias("job_idx")
    all_jobs = materialize(combined_jobs.groupBy("job").agg(min_job_state, max_job_idx))
    new_jobs = with_row_number(
        all_jobs.filter(isnull("place")).select("job"), [], ["job"], "rank"
    ).select(
        "job",
        (max_id_or_zero(all_jobs, "job_idx") + col("rank")).alias("job_idx"),
        lit(0).alias("last_id"),
    )
    jobs = (
        all_jobs.dropna(subset="place").select("job", "place.*").unionByName(new_jobs)
    )
    joined = join_lookup(new_series, jobs, ["job"], spread_by=["metric_name", "labels"])
    return with_row_number(
        joined, ["job_idx"], ["metric_name", "labels", "job"], "rank"
    ).select(
        "job_idx",
        (col("last_id") + col("rank")).alias("metric_id"),
        col("job").alias("job_id"),
        "metric_name",
        col("labels").alias("metric_labels"),
    )


def join_series(
    points: DataFrame,
    series: DataFrame,
    how: str = "inner",
    spread_by: Sequence[str] = ("metric_timestamp",),
    tasks: int | None = None,
) -> DataFrame:
    """Join points to a lookup with one row per series, using salting to handle skewed series.

    For rows other than points, set ``spread_by`` to the columns that distinguish rows within a series.
    """
    return join_lookup(points, series, SERIES_ID, spread_by, how, salts=8, tasks=tasks)


def filter_points_by_labels(
    points: DataFrame, catalog: DataFrame, pairs: Mapping[str, str], since: datetime
) -> DataFrame:
    """Return the points at or after ``since`` for series whose labels contain all of ``pairs``."""
    series = (
        with_parsed_labels(catalog)
        .filter(contains_labels(col("labels"), pairs))
        .drop("labels")
    )
    recent_points = points.filter(col("metric_timestamp") >= lit(since))
    return join_series(recent_points, series).select(
        *POINT_KEY, "job_id", "metric_name", "metric_value"
    )
