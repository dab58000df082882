"""Test that skew-handling operators return the same results as their standard equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from daymark.operators.conversion import drop_stale_lines
from daymark.operators.skew import join_lookup, with_row_number, tiled_join
from tests.builders import make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its rows on key 0, some null keys and many duplicates."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 11 != 0, row_id % 7)
    return spark.range(3000, numPartitions=5).select(
        key.alias("key"), least(row_id * 37 % 1000, lit(600)).alias("value")
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_row_number_matches_window_function(skewed, keys):
    order_by = [desc("value"), "key"]
    expected_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert collect_tuples(
        with_row_number(skewed, keys, order_by, "rank")
    ) == collect_tuples(expected_df)


def test_with_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.limit(0), ["key"], ["value"], "rank").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "key bigint, name string",
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (9, "e")],
    )
    assert collect_tuples(
        join_lookup(skewed, lookup_df, ["key"], ["value"], how)
    ) == collect_tuples(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize(("limit", "broadcast"), [("10MB", True), ("2k", False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, skewed, capsys, limit, broadcast
):
    """Catalyst underestimates this lookup at a few bytes because it is exploded from a single row."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_df = spark.range(1).select(explode(sequence("id", lit(5000))).alias("key"))
    join_lookup(skewed, lookup_df, ["key"], ["value"]).explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_tiled_join_emits_each_pair_once(spark):
    def make_join_input(id_col):
        key = (col("id") % 10 == 0).cast("bigint")
        tiles = {"left_tiles": 3 - 2 * key, "right_tiles": 4 - 3 * key}
        return (
            spark.range(50)
            .withColumns({"key": key, **tiles})
            .withColumnRenamed("id", id_col)
        )

    pairs = collect_tuples(
        tiled_join(make_join_input("a"), make_join_input("b"), ["key"], "a", "b"),
        "a",
        "b",
    )
    assert pairs == [
        (a, b) for a in range(50) for b in range(50) if (a % 10 == 0) == (b % 10 == 0)
    ]


def test_running_maximum_is_exact_across_blocks(spark):
    key_schema = "job string, metric_name string, labels string, biz_date_raw string"
    timestamps = [(line_id * 7919) % 50 + line_id // 3 for line_id in range(300)]
    rows = [
        ("hot" if line_id % 4 else "cold", "m", "{}", "d", None, line_id, ts, 1.0)
        for line_id, ts in enumerate(timestamps)
    ]
    lines_df = make_df(
        spark,
        f"{key_schema}, biz_date date, line_id bigint, source_ms bigint, value double",
        rows,
    )
    progress_df = make_df(
        spark, f"{key_schema}, converted_ms bigint", [("hot", "m", "{}", "d", 70)]
    )

    running_max = {"hot": 70, "cold": -1}
    expected = []
    for job, *_, line_id, ts, _ in rows:
        if ts > running_max[job]:
            running_max[job] = ts
            expected.append((line_id,))
    assert (
        collect_tuples(
            drop_stale_lines(lines_df, progress_df, block_lines=16), "line_id"
        )
        == expected
    )
