"""Aggregation, ranking and join helpers that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from daymark.session import broadcast_limit, materialize, shuffle_partitions


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts highest within each key.

    Rows are partially aggregated before the shuffle. The leading hash lets the sort-based aggregate compare
    keys by a single number instead of by long label strings that mostly share a prefix.
    """
    max_row = F.max(struct(*order_by)).alias("greatest")
    return rows.groupBy(xxhash64(*keys), *keys).agg(max_row).select(*keys, "greatest.*")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based ``position``.

    Spark applies small limits (see ``spark.sql.optimizer.windowGroupLimitThreshold``) before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= count)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``, without sending a hot key to a single task.

    Rows are range-partitioned and sorted so that a hot key spans many partitions, then materialized so that
    task retries see the same partitions. Offsets come from a running sum of one count per key and partition.
    Tied rows are distributed by their source partition ID. Input whose measured size is below the broadcast
    threshold gets the same numbering from a single-partition sort.
    """
    rows, can_broadcast = materialize_and_check_broadcast(rows)
    if can_broadcast:
        row_num = (
            row_number()
            .over(Window.partitionBy("_block", *keys).orderBy(*order_by))
            .cast("bigint")
        )
        return (
            rows.coalesce(1)
            .withColumn("_block", spark_partition_id())
            .select(*rows.columns, row_num.alias(name))
        )
    partitioned = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    if not keys and partitioned.rdd.getNumPartitions() <= 1:
        return partitioned.select(*rows.columns, (col("_slot") + 1).alias(name))
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        partitioned.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_rows"), F.min("_slot").alias("_first"))
        .select(
            *keys,
            "_block",
            (running_count - col("_rows") - col("_first") + 1).alias("_shift"),
        )
    )
    join_key = struct(*keys, "_block").alias("_place")
    return (
        partitioned.select("*", join_key)
        .join(offsets.select(join_key, "_shift"), "_place")
        .select(*rows.columns, (col("_slot") + col("_shift")).alias(name))
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return 8 + coalesce(octet_length(value), lit(0)).cast("bigint")


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is below the session's broadcast threshold.

    The size is measured during materialization, since Catalyst's estimate can be far too low.
    """
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation,
            F.sum(reduce(add, map(_estimate_field_bytes, rows.schema))).alias("bytes"),
        )
    )
    return materialized, (observation.get["bytes"] or 0) < broadcast_limit(
        rows.sparkSession
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = 16,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup``, handling skewed join keys.

    The lookup is materialized and measured first. Below the session's broadcast threshold it is broadcast, so
    ``rows`` is not shuffled. Otherwise, keys are salted with the hash of ``spread_by`` and AQE splits any partition
    that is still skewed. If ``tasks`` is set, the salted join instead uses at least that many tasks, regardless of
    data size. ``how`` must be inner or one of the left join types.
    """
    lookup, can_broadcast = materialize_and_check_broadcast(lookup)
    if can_broadcast:
        return rows.join(broadcast(lookup), list(on), how)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(salts)))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    if tasks:
        salted_lookup = salted_lookup.repartition(tasks, *on, "_salt")
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the same key, salting both sides.

    Both must have ``left_tiles`` and ``right_tiles`` columns: the key's number of salt buckets on each side.
    Each pair of buckets is joined independently.
    """

    def assign_salt(side: str, id_col: str) -> Column:
        return pmod(xxhash64(id_col), col(f"{side}_tiles"))

    def explode_salts(side: str) -> Column:
        return explode(sequence(lit(0).cast("bigint"), col(f"{side}_tiles") - 1))

    salt_cols = ["_left_part", "_right_part"]
    tile_count_cols = ["left_tiles", "right_tiles"]
    left = left.withColumn("_left_part", assign_salt("left", left_id)).withColumn(
        "_right_part", explode_salts("right")
    )
    right = right.withColumn("_right_part", assign_salt("right", right_id)).withColumn(
        "_left_part", explode_salts("left")
    )
    # The output is much larger than the input, so fix the partition count instead of letting AQE size it by input.
    left = left.drop(*tile_count_cols).repartition(
        shuffle_partitions(left.sparkSession), *on, *salt_cols
    )
    return left.join(right.drop(*tile_count_cols), [*on, *salt_cols]).drop(*salt_cols)
