"""Test the sample store layout: partition-scoped deletes, data skipping and external reads of retained data."""

from datetime import date

import pyarrow.dataset as ds
from pyspark.sql.functions import col, create_map, format_string, lit, md5

from daymark.clock import DAY
from daymark.plans import maintenance
from daymark.plans.context import JobContext
from daymark.storage import day_folders
from daymark.storage.samples import SampleStore
from tests.builders import NOW, at, ms, sample, collect_tuples
from tests.plans import sum_scan_metric


def test_delete_rewrites_only_affected_bucket_and_day_partitions(job_context):
    samples = [
        sample(f"03-{day}", day, job=job)
        for day in (10, 11, 12)
        for job in ("shop", "mill")
    ]
    samples += [
        sample(ts, -1, "faulty", job="shop") for ts in ("03-10 22:15:07", "03-13")
    ]
    maintenance.copy_store(context := job_context(store_samples=samples))
    paths_before = set(SampleStore(context.warehouse).folders())
    shop_paths = set(SampleStore(context.warehouse).folders("shop"))
    assert (len(paths_before), len(shop_paths)) == (7, 4)

    maintenance.delete_by_second(
        context := job_context(), "shop", ms("03-10 22:15:07") // 1000, apply=True
    )
    paths_after = set(SampleStore(context.warehouse).folders())
    assert paths_before - paths_after == {
        path for path in shop_paths if path.endswith(("03-10", "03-13"))
    }
    assert [path[-14:] for path in paths_after - paths_before] == ["day=2026-03-10"]
    assert collect_tuples(context.cleaned_store(), "value") == [
        (10,),
        (10,),
        (11,),
        (11,),
        (12,),
        (12,),
    ]
    assert len(context.cleaned_store("mill").inputFiles()) == 3


def test_deleting_every_series_leaves_an_empty_store(job_context):
    context = job_context(store_samples=[sample("03-10", job="shop")])
    maintenance.delete_by_second(context, "shop", ms("03-10") // 1000, apply=True)
    assert job_context().cleaned_store().isEmpty()


def test_lookups_push_down_filters_and_skip_row_groups(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(day_folders, "ROW_GROUP_ROWS", 500)
    row_id = col("id")
    labels = {
        "job": format_string("job%d", row_id % 10),
        "biz_date": format_string("%d/3/2026", 1 + row_id % 3),
        "auid": md5(row_id.cast("string")),
    }
    label_map = create_map(
        *[part for name, value in labels.items() for part in (lit(name), value)]
    )
    columns = {
        "metric_name": lit("sales"),
        "labels": label_map,
        "ts": lit(at("03-17")),
        "value": row_id * 1.0,
    }
    spark.range(15_000).withColumns(columns).write.parquet(
        f"{tmp_path}/store_samples.parquet"
    )
    maintenance.retain_samples(
        context := JobContext(spark, str(tmp_path), f"{tmp_path}/output", NOW)
    )

    matched_df = maintenance.find_samples(context, "job4", date(2026, 3, 2)).rows
    assert sorted(row.value for row in matched_df.collect()) == list(
        range(4, 15_000, 30)
    )
    matched_df.explain("formatted")
    assert "EqualTo(job,job4), EqualTo(biz_date,2026-03-02)]" in capsys.readouterr().out
    assert sum_scan_metric(matched_df, "numOutputRows") == 500

    # This audit ID is within every row group's min/max range, so only Bloom filters can prune row groups.
    matched_df = maintenance.find_samples(
        context, auid="8f14e45fceea167a5a36dedd4bea2543"
    ).rows
    assert [row.value for row in matched_df.collect()] == [7] and sum_scan_metric(
        matched_df, "numOutputRows"
    ) <= 1000


def test_retention_without_archive_publishes_new_version_for_external_readers(
    job_context,
):
    def run_retention(now, **tables):
        folder = maintenance.retain_samples(job_context(now, **tables)).counters()[
            "kept_folder"
        ]
        return folder, sorted(
            row["value"] for row in ds.dataset(folder).to_table().to_pylist()
        )

    first_run = run_retention(
        NOW, store_samples=[sample("03-03", 1), sample("03-04", 2), sample("03-05", 3)]
    )
    assert first_run[1] == [2, 3] and run_retention(NOW) == first_run
    folder, values = run_retention(NOW + DAY)
    assert folder > first_run[0] and values == [3]
