"""Tests that migration idempotently merges the store's history into the ingest tables."""

import pytest

from daymark.clock import DAY
from daymark.operators import submissions
from daymark.plans import ingest, migrate
from tests.builders import (
    NAN,
    NOW,
    at,
    ms,
    make_request,
    sample,
    make_request_series,
    collect_tuples,
)
from tests.plans import executed_plan

SHOP_LABELS = {"job": "shop", "biz_date": "10/03/2026"}
TABLES = (
    ingest.VALUES,
    ingest.SERIES_DICTIONARY,
    ingest.QUARANTINE,
    migrate.MIGRATION_REPORT,
)


def test_migration_keeps_latest_submission_and_is_idempotent(job_context, monkeypatch):
    write_request = make_request(
        1,
        *[
            make_request_series((1.0, ms("03-12")), name=name, **SHOP_LABELS)
            for name in "abcd"
        ],
    )
    samples = [
        sample("03-12", 9, "a", **SHOP_LABELS),
        sample("03-13", 2, "b", **SHOP_LABELS),
        sample("03-13", 3, "b", **SHOP_LABELS),
    ]
    samples += [
        sample("03-11", 1, "c", job="shop", biz_date="10/3/2026"),
        sample("03-11", 4, None, **SHOP_LABELS),
    ]
    samples += [sample("03-09", **SHOP_LABELS)] * 2 + [sample("03-11", job="shop")]
    samples += [
        sample("03-11", 0, "converter_day_wm", **SHOP_LABELS),
        sample("03-11", 5, job="bank", biz_date="10/03/2026"),
    ]
    ingest.ingest_requests(
        context := job_context(write_requests=[write_request], store_samples=samples)
    )
    existing_series = collect_tuples(context.warehouse.read(ingest.SERIES_DICTIONARY))

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(migrate, "_job_report")
        migrate.migrate_store(job_context(NOW + DAY), ["shop"])
    migrated_df = migrate.migrate_store(
        context := job_context(NOW + DAY), ["shop"]
    ).rows
    assert collect_tuples(
        migrated_df,
        "metric_name",
        "value",
        "origin",
        "superseded_value",
        "comparison",
        "created_at",
    ) == [
        ("", 4, "store", None, "store_only", NOW + DAY),
        ("a", 1, "ingest", 9, "differs", NOW),
        ("b", 3, "store", 1, "differs", NOW),
        ("c", 1, "ingest", 1, "same", NOW),
        ("d", 1, "ingest", None, "ingest_only", NOW),
    ]
    _, series_dictionary, quarantined, report = snapshots = [
        collect_tuples(context.warehouse.read(table)) for table in TABLES
    ]
    assert (
        series_dictionary[1:] == existing_series
        and len(quarantined) == 2
        and report == [("shop", 5, 2, 1, 1, 1, 2)]
    )

    rerun = migrate.migrate_store(context := job_context(NOW + 2 * DAY), ["shop"])
    assert (
        collect_tuples(rerun.rows) == collect_tuples(migrated_df)
        and [collect_tuples(context.warehouse.read(table)) for table in TABLES]
        == snapshots
    )

    migrated_df = migrate.migrate_store(
        job_context(store_samples=[sample("03-14", 7, "a", **SHOP_LABELS)])
    ).rows
    changed = collect_tuples(
        migrated_df.filter("metric_name IN ('a', 'sales')"),
        "job",
        "value",
        "accepted_samples",
    )
    assert changed == [("bank", 5, 1), ("shop", 7, 3)]


def test_first_seen_records_are_computed_only_for_new_series(job_context, monkeypatch):
    samples = [sample("03-12", 1, "old", **SHOP_LABELS)] * 5 + [
        sample(day, 2, "new", **SHOP_LABELS) for day in ("03-13", "03-11")
    ]
    write_request = make_request(
        1, make_request_series((1.0, ms("03-12")), name="old", **SHOP_LABELS)
    )
    ingest.ingest_requests(
        context := job_context(write_requests=[write_request], store_samples=samples)
    )
    captured_rows = []
    original_first_sightings = submissions.first_sightings

    def spy_first_sightings(validated_df):
        captured_rows.extend(collect_tuples(validated_df, "metric_name"))
        return original_first_sightings(validated_df)

    monkeypatch.setattr(submissions, "first_sightings", spy_first_sightings)
    migrate.migrate_store(context)
    assert captured_rows == [("new",)] * 2
    series_dictionary = collect_tuples(
        context.warehouse.read(ingest.SERIES_DICTIONARY),
        "metric_id",
        "metric_name",
        "created_at",
    )
    assert series_dictionary == [(1, "old", at("03-17 12:00")), (2, "new", at("03-11"))]


def test_reconciles_null_and_nan_without_full_outer_join_or_broadcast(
    job_context, many_partitions
):
    ingested_values = {"a": None, "b": 1.0, "c": None, "d": NAN}
    write_request = make_request(
        1,
        *[
            make_request_series((value, ms("03-12")), name=name, **SHOP_LABELS)
            for name, value in ingested_values.items()
        ],
    )
    stored_values = [
        ("a", "03-12", 5.0),
        ("b", "03-13", None),
        ("d", "03-11", NAN),
        ("e", "03-11", None),
    ]
    samples = [
        (name, list(SHOP_LABELS.items()), at(day), value)
        for name, day, value in stored_values
    ] * 2
    samples += [
        ("f", None, at("03-12"), 1.0),
        ("f", list(SHOP_LABELS.items()), None, 1.0),
    ]
    ingest.ingest_requests(
        context := job_context(
            write_requests=[write_request] * 2, store_samples=samples
        )
    )
    migrate.migrate_store(context)

    reconciled_df = migrate.reconcile_values(context.warehouse)
    actual = [
        (row.metric_name, row.origin, str(row.superseded_value), row.comparison)
        for row in reconciled_df.collect()
    ]
    assert sorted(actual) == [
        ("a", "ingest", "5.0", "differs"),
        ("b", "store", "1.0", "differs"),
        ("c", "ingest", "None", "ingest_only"),
        ("d", "ingest", "nan", "same"),
        ("e", "store", "None", "store_only"),
    ]
    assert "FullOuter" not in executed_plan(
        reconciled_df
    ) and "Broadcast" not in executed_plan(reconciled_df)
    assert collect_tuples(context.warehouse.read(ingest.QUARANTINE), "reason") == [
        ("invalid submission timestamp",)
    ]
