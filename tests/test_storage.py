"""Tests that table writes are atomic and upserts rewrite only the affected partitions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import left, lit

from daymark.plans.load_points import load_responses, register_response_series
from daymark.plans.maintenance import compact_facts, reorganize_facts
from daymark.session import shared_folder
from daymark.storage.facts import CHUNKS, RECENT, build_pushdown_filter
from daymark.storage.warehouse import Table, Warehouse
from tests.builders import (
    NAN,
    make_response_series,
    at,
    make_daily_points,
    entry,
    make_df,
    pair,
    make_response,
    collect_tuples,
)
from tests.comparison import assert_same_rows

PRICES_TABLE = Table(
    "prices",
    "item string, price int",
    key=("item",),
    partition=lambda: left("item", lit(1)),
)
LOG_TABLE = Table("log", PRICES_TABLE.schema)


def _create_prices_df(spark, **prices):
    return make_df(spark, PRICES_TABLE.schema, prices.items())


def test_upsert_keeps_latest_write_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.upsert(PRICES_TABLE, _create_prices_df(spark, tea=1, tofu=7, jam=2))
    j_partition, t_partition = warehouse.folders(PRICES_TABLE)
    warehouse.upsert(PRICES_TABLE, _create_prices_df(spark, tea=None, egg=3))
    assert collect_tuples(warehouse.read(PRICES_TABLE)) == [
        ("egg", 3),
        ("jam", 2),
        ("tea", None),
        ("tofu", 7),
    ]
    assert j_partition in warehouse.folders(
        PRICES_TABLE
    ) and warehouse.unused_folders() == [t_partition]

    matched_df = warehouse.read_matching(
        PRICES_TABLE, _create_prices_df(spark, tea=0, ham=0).select("item")
    )
    assert collect_tuples(matched_df) == [("tea", None)] and all(
        "/part=t/" in path for path in matched_df.inputFiles()
    )
    for price in (5, 4):
        warehouse.upsert(
            PRICES_TABLE,
            make_df(spark, PRICES_TABLE.schema, [("jam", price), (None, price)]),
        )
    assert collect_tuples(Warehouse(spark, str(tmp_path)).read(PRICES_TABLE)) == [
        (None, 4),
        ("egg", 3),
        ("jam", 4),
        ("tea", None),
        ("tofu", 7),
    ]


def test_compaction_merges_only_appends_since_last_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    folder_listings = []
    for _ in range(2):
        for price in range(3):
            warehouse.append(LOG_TABLE, _create_prices_df(spark, tea=price))
        warehouse.compact(LOG_TABLE)
        folder_listings.append(warehouse.folders(LOG_TABLE))
    assert (
        list(map(len, folder_listings)) == [1, 2]
        and folder_listings[0] == folder_listings[1][:1]
    )
    assert collect_tuples(warehouse.read(LOG_TABLE).groupBy("price").count()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_pushdown_filter_skips_rows_between_backfill_and_current_month(spark):
    stored_df = make_df(spark, "metric_points", make_daily_points(1, [1] * 3000))
    incoming_df = make_df(
        spark,
        "metric_points",
        make_daily_points(1, [2], last=date(2019, 5, 2)) + make_daily_points(1, [2, 2]),
    )
    assert collect_tuples(
        stored_df.filter(build_pushdown_filter(incoming_df)), "metric_timestamp"
    ) == [
        (at("2019-05-02"),),
        (at("03-16"),),
        (at("03-17"),),
    ]


def test_failed_transaction_rolls_back(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.upsert(PRICES_TABLE, _create_prices_df(spark, tea=1))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.upsert(PRICES_TABLE, _create_prices_df(spark, tea=2))
        warehouse.append(LOG_TABLE, _create_prices_df(spark, tea=2))
        assert Warehouse(spark, str(tmp_path)).read(LOG_TABLE).isEmpty()
        raise KeyboardInterrupt
    for reader in (warehouse, Warehouse(spark, str(tmp_path))):
        assert (
            collect_tuples(reader.read(PRICES_TABLE)),
            collect_tuples(reader.read(LOG_TABLE)),
        ) == ([("tea", 1)], [])


def test_rejects_write_from_stale_snapshot(spark, tmp_path):
    first_writer = Warehouse(spark, str(tmp_path))
    stale_writer = Warehouse(spark, str(tmp_path))
    first_writer.append(LOG_TABLE, _create_prices_df(spark, tea=1))
    with pytest.raises(FileExistsError):
        stale_writer.append(LOG_TABLE, _create_prices_df(spark, jam=2))
    assert collect_tuples(Warehouse(spark, str(tmp_path)).read(LOG_TABLE)) == [
        ("tea", 1)
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:/a/"}
            )
        )
        == "hdfs:/a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_series_registration_assigns_sequential_ids_and_is_idempotent(job_context):
    point = pair("03-17", 1)
    incoming_series = [
        make_response_series(point, job="shop", env="prod"),
        make_response_series(point, job="shop"),
        make_response_series(point, job="bank"),
    ]
    context = job_context(
        metric_catalog=[entry(4, 7, env="prod")],
        range_responses=[make_response(1, *incoming_series)],
    )
    expected_catalog = [(4, 7, "shop"), (4, 8, "shop"), (5, 1, "bank")]
    for expected_added in (2, 0):
        result = register_response_series(context)
        assert (
            collect_tuples(result.rows, "job_idx", "metric_id", "job")
            == expected_catalog
        )
        assert result.counters() == {"series_added": expected_added}
        context = job_context()


@pytest.mark.parametrize("fold", [True, False])
def test_load_is_idempotent_and_rewrites_only_affected_months(job_context, fold):
    response = make_response(
        1, make_response_series(pair("03-17", 5), pair("03-18", 6), job="shop")
    )
    context = job_context(
        metric_catalog=[entry(1, 1)],
        metric_points=make_daily_points(1, [1] * 60),
        range_responses=[response],
    )
    first_load = load_responses(context, fold)
    second_load = load_responses(job_context(), fold)
    assert first_load.counters() == {"inserted": 1, "updated": 1, "refused_bodies": 0}
    assert second_load.counters() == {"inserted": 0, "updated": 2, "refused_bodies": 0}

    context = job_context()
    compacted_rows = collect_tuples(compact_facts(context).rows)
    assert (
        compacted_rows
        == collect_tuples(first_load.rows.drop("change"))
        == collect_tuples(second_load.rows.drop("change"))
    )
    assert len(compacted_rows) == 61 and compacted_rows[-2:] == [
        (1, 1, at("03-17"), 5.0, 101),
        (1, 1, at("03-18"), 6.0, 101),
    ]
    assert [Path(path).name for path in context.warehouse.folders(CHUNKS)] == [
        "month=2026-03-01"
    ]
    assert context.warehouse.folders(RECENT) == []


def test_reorganized_files_are_sorted_pruned_and_complete(job_context):
    recent_points = [
        point
        for job_idx in range(1, 12)
        for point in make_daily_points(job_idx % 3, [NAN, *range(40)], job_idx=job_idx)
    ]
    context = job_context(
        metric_points=recent_points
        + make_daily_points(1, range(4), last=date(2019, 3, 2))
    )
    summary_df = reorganize_facts(context).rows
    assert len(collect_tuples(summary_df.select("job_idx", "bucket").distinct())) == 11

    facts = job_context().facts()
    expected_df = make_df(
        context.spark,
        "metric_points",
        recent_points + make_daily_points(1, [2, 3], last=date(2019, 3, 2)),
    )
    assert_same_rows(
        facts.points().drop("response_id").toArrow(), expected_df.toArrow()
    )
    files = facts.points(month=date(2026, 2, 1)).inputFiles()
    assert len(files) > 1 and all("/month=2026-02-01/bucket=" in path for path in files)
    for path in files:
        rows = pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
        sort_keys = [
            (row["job_idx"], row["metric_id"], -row["metric_timestamp"].timestamp())
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)

    facts.drop_chunks_before(date(2026, 3, 1))
    assert facts.points().count() == 11 * 17
