"""Backfill the ingest tables from the store's business-dated history, and reconcile the two sources.

A store sample is treated as a submission with a null request id. During deduplication it therefore ranks below an
ingested sample with the same timestamp, and ties between store samples are broken by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    unix_millis,
    when,
)

from daymark.functions.labels import NAME, label_or_empty, with_labels
from daymark.operators import submissions as ops
from daymark.operators.catalog import SERIES_NAME
from daymark.operators.executions import run_status
from daymark.operators.store import filter_business_samples, label
from daymark.plans import ingest
from daymark.plans.context import JobContext, JobResult, total
from daymark.session import materialize
from daymark.storage.warehouse import Table, Warehouse

STORE_ENDPOINT = "store"
COMPARISONS = ("ingest_only", "store_only", "same", "differs")
_VALUE = [*SERIES_NAME, "biz_date"]

# Tracks what has already been migrated for each value, so that a rerun adds only the delta.
MIGRATED = Table(
    "migrated_values",
    f"job string, metric_name string, labels string, biz_date date, last {ingest.SAMPLE_TYPE}, accepted_samples bigint",
    key=tuple(_VALUE),
)
MIGRATION_REPORT = Table(
    "migration_report",
    "job string, accepted bigint, refused bigint, ingest_only bigint, store_only bigint, same bigint, differs bigint",
    key=("job",),
)


def _to_submissions(samples: DataFrame) -> DataFrame:
    labels = col("labels")
    name = col("metric_name")
    return filter_business_samples(samples).select(
        lit(None).cast("bigint").alias("request_id"),
        *[
            lit(None).cast("int").alias(position)
            for position in ("series_pos", "sample_pos")
        ],
        lit(STORE_ENDPOINT).alias("endpoint_path"),
        col("ts").alias("received_at"),
        coalesce(name, label_or_empty(labels, NAME)).alias("metric_name"),
        when(name.isNull(), labels)
        .otherwise(with_labels(labels, {NAME: name}))
        .alias("labels"),
        "value",
        unix_millis("ts").alias("timestamp_ms"),
        lit(None).cast("string").alias("malformed_line"),
    )


def _upsert_values(context: JobContext, validated: DataFrame) -> None:
    warehouse = context.warehouse
    sample_count = col("accepted_samples")
    audit_columns = ["created_at", "updated_at"]
    migrated = warehouse.read(MIGRATED).withColumnsRenamed(
        {"last": "last_before", "accepted_samples": "counted"}
    )
    spans = (
        ops.submission_span(validated)
        .drop("first")
        .join(migrated, _VALUE, "left")
        .fillna(0, ["counted"])
    )
    changed = materialize(
        spans.filter(
            (sample_count > col("counted")) | (col("last") > col("last_before"))
        )
    )
    changed = changed.withColumns(
        {
            "last": greatest("last", "last_before"),
            "accepted_samples": greatest(sample_count, "counted"),
        }
    )
    warehouse.upsert(MIGRATED, changed)
    series_ids = ingest.register_series(warehouse, validated).select(
        *SERIES_NAME, "metric_id"
    )
    deltas = changed.withColumn("accepted_samples", sample_count - col("counted")).join(
        series_ids, SERIES_NAME
    )
    warehouse.upsert(
        ingest.VALUES,
        deltas.withColumns(dict.fromkeys(audit_columns, lit(context.now))),
    )


def reconcile_values(warehouse: Warehouse) -> DataFrame:
    """Return the value table with each value's ``origin``, the value it superseded, and how the two compare.

    A value that was never ingested must come from the store, so only ingested values are compared, which reduces
    the shuffle.
    """

    def select_last_value(spans: DataFrame, name: str) -> DataFrame:
        return spans.select(
            *_VALUE,
            col("last.value").alias(name),
            col("last.timestamp_ms").alias(f"{name}_ms"),
        )

    ingest_values = select_last_value(
        ops.submission_span(warehouse.read(ingest.SUBMISSIONS)), "ingested"
    )
    store_values = select_last_value(warehouse.read(MIGRATED), "stored")
    ingested = col("ingested")
    stored = col("stored")
    store_is_newer = col("stored_ms") > col("ingested_ms")
    comparison = (
        when(isnull("stored_ms"), "ingest_only")
        .when(ingested == stored, "same")
        .otherwise("differs")
    )
    comparison_results = ingest_values.join(store_values, _VALUE, "left").select(
        *_VALUE,
        when(store_is_newer, "store").otherwise("ingest").alias("origin"),
        when(store_is_newer, ingested).otherwise(stored).alias("superseded_value"),
        comparison.alias("comparison"),
    )
    # Materialize the comparison first, so that no task holds both of its inputs and the value table at once.
    reconciled = ingest.read_current_values(warehouse).join(
        materialize(comparison_results), _VALUE, "left"
    )
    return reconciled.fillna({"origin": "store", "comparison": "store_only"})


def _job_report(validated: DataFrame, reconciled: DataFrame) -> DataFrame:
    outcomes = validated.select(
        "job", when(isnull("reason"), "accepted").otherwise("refused").alias("kind")
    )
    by_job = outcomes.union(reconciled.select("job", "comparison")).groupBy("job")
    return by_job.agg(
        *[
            count_if(col("kind") == kind).alias(kind)
            for kind in ("accepted", "refused", *COMPARISONS)
        ]
    )


def migrate_store(
    context: JobContext,
    jobs: list[str] | None = None,
    staleness_days: int = ops.STALENESS_DAYS,
) -> JobResult:
    """Ingest the store's business-dated samples for the given jobs or all jobs, and return the merged value table.

    Samples are validated, quarantined and registered as if they had been submitted at their own timestamps. The store
    is not modified. All writes commit in one transaction, including the per-job counts in ``migration_report``, and a
    rerun adds only samples that are new in the store.
    """
    warehouse = context.warehouse
    samples = context.table("store_samples")
    job_filter = lit(True) if jobs is None else col("job").isin(jobs)
    submissions = _to_submissions(
        samples.withColumn("job", label("job")).filter(job_filter)
    )
    validated = materialize(ops.validate(submissions, staleness_days))
    quarantined = warehouse.read(ingest.QUARANTINE).filter(isnull("request_id"))
    rejected = ops.rejected(validated)
    with warehouse.transaction():
        warehouse.append(
            ingest.QUARANTINE,
            rejected if quarantined.isEmpty() else rejected.exceptAll(quarantined),
        )
        _upsert_values(context, validated)
        reconciled = materialize(reconcile_values(warehouse))
        job_counts = warehouse.upsert(
            MIGRATION_REPORT, _job_report(validated, reconciled.filter(job_filter))
        )
    report = job_counts.agg(
        *[total(name).alias(name) for name in job_counts.columns if name != "job"]
    )
    return JobResult(
        reconciled,
        report.withColumn("status", run_status(col("accepted"), col("refused"))),
    )
