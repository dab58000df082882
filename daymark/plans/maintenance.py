"""Maintenance jobs: delete series, expire old day and month partitions, and compact accumulated upserts."""

from __future__ import annotations

from datetime import UTC, date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    xxhash64,
)

from daymark.clock import DAY
from daymark.frames import single_row_df
from daymark.functions.calendar import utc_day
from daymark.functions.numbers import finite_or_null
from daymark.operators import deletion
from daymark.operators.catalog import SERIES_ID
from daymark.operators.skew import join_lookup
from daymark.operators.store import (
    PROMOTED_LABELS,
    STORE_SERIES_KEYS,
    filter_by_promoted_labels,
    with_promoted_labels,
)
from daymark.plans.context import JobContext, JobResult
from daymark.session import materialize
from daymark.sources.tables import SCHEMAS
from daymark.storage.chunks import JOB_BUCKETS, point_month
from daymark.storage.day_folders import DayPartitions
from daymark.storage.samples import STORED_SAMPLES, SampleStore


def copy_store(context: JobContext, job_buckets: int = JOB_BUCKETS) -> JobResult:
    """Write and return a copy of the store, partitioned by job bucket and day and excluding deleted series."""
    store = SampleStore(context.warehouse)
    store.create(context.cleaned_store(), job_buckets)
    return JobResult(
        store.read(), single_row_df(context.spark, folders=len(store.folders()))
    )


def _delete_series(
    context: JobContext, scope: deletion.DeletionScope, series_to_delete: DataFrame
) -> None:
    """Delete series from the store copy. The first deletion creates it; later ones rewrite only affected partitions."""
    store = SampleStore(context.warehouse)
    if not store.exists():
        store.create(
            deletion.exclude_series(context.cleaned_store(), scope, series_to_delete)
        )
    elif days := deletion.get_series_days(
        store.read(scope.job), scope, series_to_delete
    ):
        remaining = deletion.exclude_series(
            store.read(scope.job, days), scope, series_to_delete
        )
        store.replace(store.folders(scope.job, days), remaining)


def delete_by_biz_date(
    context: JobContext,
    job: str,
    comparison: str,
    threshold: date,
    metric: str | None = None,
    lookback_days: int = 30,
    apply: bool = False,
) -> JobResult:
    """Delete a job's series whose business date is gt, lt, ge, le or eq a threshold (dry run by default).

    With ``apply``, they are removed from the output folder's copy of the store, which the first deletion creates.
    Returns the outcome for every series evaluated.
    """
    if not isinstance(threshold, date):
        raise ValueError(f"threshold must be a date, not {threshold!r}")
    scope = deletion.DeletionScope(job, metric)
    outcome = col("outcome")
    series_outcomes = deletion.outcomes_by_biz_date(
        context.cleaned_store(job),
        scope,
        comparison,
        threshold,
        context.now,
        lookback_days * DAY,
    )
    if apply:
        series_outcomes = materialize(series_outcomes)
        _delete_series(context, scope, series_outcomes.filter(outcome == "deleted"))
        remaining_counts = deletion.count_series_samples(
            context.cleaned_store(job), scope, "samples_after"
        )
        rows = series_outcomes.join(remaining_counts, STORE_SERIES_KEYS, "left").fillna(
            0, ["samples_after"]
        )
    else:
        rows = series_outcomes.withColumn("samples_after", col("samples_before"))
    report = series_outcomes.agg(
        count_if(outcome == "deleted").alias("matched"),
        count_if(outcome == "no_biz_date").alias("skipped_no_biz_date"),
        count_if(outcome == "unparseable").alias("skipped_unparseable"),
        count_if((outcome == "deleted") & lit(apply)).alias("deleted"),
    )
    return JobResult(rows, report)


def delete_by_second(
    context: JobContext,
    job: str,
    second: int,
    metric: str | None = None,
    apply: bool = False,
) -> JobResult:
    """Delete a job's series that have a sample in the given epoch second (dry run by default).

    With ``apply``, they are removed from the output folder's copy of the store. Returns the matching series.
    """
    scope = deletion.DeletionScope(job, metric)
    matched = deletion.find_series_at_second(context.cleaned_store(job), scope, second)
    if apply:
        matched = materialize(matched)
        _delete_series(context, scope, matched)
    return JobResult(
        matched,
        matched.agg(count("*").alias("matched"), count_if(lit(apply)).alias("deleted")),
    )


def expire_days(
    spark: SparkSession,
    folder: str,
    today: date,
    retention_days: int = 14,
    archive_folder: str | None = None,
) -> int:
    """Archive or drop the day partitions older than the retention period, and return their count.

    Each partition is handled atomically, so the next run completes an interrupted one.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    live = DayPartitions(spark, folder)
    archive = DayPartitions(spark, archive_folder) if archive_folder else None
    expired = [day for day in live.days() if day < today - retention_days * DAY]
    for day in expired:
        if archive:
            live.move_day(day, archive)
        else:
            live.drop_day(day)
    return len(expired)


def _day_inventory(spark: SparkSession, folder: str, location: str) -> DataFrame:
    return (
        DayPartitions(spark, folder)
        .read(SCHEMAS["store_samples"])
        .groupBy(utc_day(col("ts")).alias("day"), lit(location).alias("location"))
        .agg(
            count("*").alias("samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _find_missing_samples(samples: DataFrame, stored: DataFrame) -> DataFrame:
    """Return samples missing from ``stored``, preserving duplicates. Only days whose checksums differ are diffed."""
    day = utc_day(col("ts"))
    labels = sort_array(map_entries("labels"))
    samples, stored = (
        df.withColumns({"labels": labels, "day": day}) for df in (samples, stored)
    )
    checksum = F.sum(xxhash64(*samples.columns).cast("decimal(28, 0)"))
    source_checksums, stored_checksums = (
        df.groupBy("day").agg(count("*"), checksum) for df in (samples, stored)
    )
    changed_days = materialize(
        source_checksums.subtract(stored_checksums).select("day")
    )
    samples, stored = (
        join_lookup(df, changed_days, ["day"], ["ts", "value"], "left_semi")
        for df in (samples, stored)
    )
    return (
        samples.exceptAll(stored)
        .withColumn("labels", map_from_entries("labels"))
        .drop("day")
    )


def _store_new_samples(
    context: JobContext, live: DayPartitions, archive: DayPartitions | None
) -> None:
    """Stage new samples and commit each day with a single rename, so the next run completes an interrupted one."""
    day = utc_day(col("ts"))
    samples = context.table("store_samples")
    if stored_dfs := [
        tier.read(SCHEMAS["store_samples"])
        for tier in (live, archive)
        if tier and tier.days()
    ]:
        samples = _find_missing_samples(
            samples, reduce(DataFrame.unionByName, stored_dfs)
        )
    staging = DayPartitions(context.spark, live.files.draft_beside(live.root))
    staging.append(
        with_promoted_labels(samples.filter(~day.isin(live.days(dropped=True)))),
        day,
        PROMOTED_LABELS,
    )
    for new_day in staging.days():
        staging.move_day(new_day, live)


def _live_folder(context: JobContext) -> str:
    return f"{context.warehouse.root}/samples_by_day"


def retain_samples(
    context: JobContext, retention_days: int = 14, archive_folder: str | None = None
) -> JobResult:
    """Append the store's new samples to their day partitions, expire old ones, and list the retained days.

    Without an archive folder, expired days are dropped permanently. Their files are not deleted, so the retained days
    are then published as a new version for other readers, at the report's ``kept_folder``.
    """
    spark = context.spark
    live = DayPartitions(context.spark, _live_folder(context))
    _store_new_samples(
        context, live, DayPartitions(spark, archive_folder) if archive_folder else None
    )
    removed_count = expire_days(
        spark,
        live.root,
        context.now.astimezone(UTC).date(),
        retention_days,
        archive_folder,
    )
    inventory = _day_inventory(spark, live.root, "live")
    report = single_row_df(spark, days_removed=removed_count)
    if archive_folder:
        return JobResult(
            inventory.unionByName(_day_inventory(spark, archive_folder, "archive")),
            report,
        )
    versions_root = f"{context.warehouse.root}/kept_samples"
    published_folder = live.publish_version(
        versions_root, STORED_SAMPLES.schema, utc_day(col("ts")), PROMOTED_LABELS
    )
    return JobResult(inventory, report.withColumn("kept_folder", lit(published_folder)))


def find_samples(
    context: JobContext,
    job: str | None = None,
    business_date: date | None = None,
    auid: str | None = None,
    archive_folder: str | None = None,
) -> JobResult:
    """Return the retained samples matching a job, business date and audit id, including the archive if one is given.

    All three filters are pushed down to the Parquet reader, which skips row groups that cannot match.
    """
    tiers = [
        DayPartitions(context.spark, folder)
        for folder in (_live_folder(context), archive_folder)
        if folder
    ]
    retained = reduce(
        DataFrame.union, [tier.read(STORED_SAMPLES.schema) for tier in tiers]
    )
    matched = filter_by_promoted_labels(
        retained, job=job, biz_date=business_date, auid=auid
    )
    return JobResult(matched, matched.agg(count("*").alias("samples")))


def reorganize_facts(
    context: JobContext, retention_years: int = 7, series_buckets: int | None = None
) -> JobResult:
    """Repartition the fact table by month and job bucket, drop expired months, and return stats per month and job.

    With ``series_buckets`` above 1, joins to the catalog avoid shuffling points and run with one task per bucket.
    """
    today = context.now.astimezone(UTC).date()
    chunks = context.facts().reorganize(
        date(today.year - retention_years, today.month, 1), series_buckets
    )
    rows = (
        chunks.groupBy("month", "job_idx", "bucket")
        .agg(
            count("*").alias("points"),
            count_distinct("metric_id").alias("series"),
            F.min("metric_timestamp").alias("first_ts"),
            F.max("metric_timestamp").alias("last_ts"),
        )
        .select("month", "job_idx", "points", "series", "first_ts", "last_ts", "bucket")
    )
    return JobResult(
        rows,
        chunks.agg(count("*").alias("points"), count_distinct("month").alias("months")),
    )


def summarize_months(context: JobContext, jobs: list[str] | None = None) -> JobResult:
    """Aggregate point counts and finite-value statistics per metric and month, for the given jobs or all jobs."""
    facts = context.facts()
    value = finite_or_null(col("metric_value"))
    metric_key = ["job", "metric_name"]
    series = facts.catalog().select(
        *SERIES_ID, col("job_id").alias("job"), "metric_name"
    )
    points = facts.points_of(
        series if jobs is None else series.filter(col("job").isin(jobs))
    )
    rows = points.groupBy(*metric_key, point_month().alias("month")).agg(
        count_distinct(*SERIES_ID).alias("series"),
        count("*").alias("points"),
        count(value).alias("finite_points"),
        F.min(value).alias("min_value"),
        avg(value).alias("mean_value"),
        F.max(value).alias("max_value"),
    )
    return JobResult(rows, points.agg(count("*").alias("points")))


def compact_facts(context: JobContext) -> JobResult:
    """Compact recent upserts into the fact table's monthly chunks and return the full table."""
    facts = context.facts()
    facts.compact()
    points = facts.points().drop("response_id")
    return JobResult(points, points.agg(count("*").alias("points")))
