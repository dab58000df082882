"""Approximate nearest neighbour search by inner product, using a permutation index sharded by pivot.

Each vector is assigned to a shard of its nearest pivot, and a query is routed only to the shards of its own nearest
pivots. Within a shard, inverted files rank the vectors by footrule distance and the top candidates are reranked. Each
task holds one shard and one block of its queries, so clusters of similar vectors or queries cannot skew task sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.frames import empty_df
from daymark.llm.batches import from_bytes, sub_batch_udf, to_matrix
from daymark.llm.permutations import (
    PIVOT_DTYPE,
    InvertedFiles,
    ShardLayout,
    choose_pivots,
    nearest_pivots,
)
from daymark.llm.vectors import (
    count_by_dimension,
    id_and_vector,
    is_valid_vector,
    sample_vectors,
)
from daymark.operators.skew import top_n_per_key, join_lookup
from daymark.session import materialize, shuffle_partitions

_RESULT_SCHEMA = "query_id bigint, id bigint, score double"
_GROUND_TRUTH_SCHEMA = f"{_RESULT_SCHEMA}, home bigint, share double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and tuning a permutation index.

    Each vector is indexed by its ``depth`` nearest pivots. The pivot count is the larger of ``pivots`` and the square
    root of the row count. Pivots are chosen from a sample of ``sample_rows`` vectors, but every row is indexed.

    ``probe_queries`` queries are then run by brute force over the whole index, to find how many pivots a query must
    probe and what fraction of a shard it must rerank to reach ``recall``. Clustered vectors need only a small part of
    the index searched; unstructured vectors need most of it.
    """

    pivots: int = 1024
    depth: int = 48
    recall: float = 0.97
    shard_rows: int = 8192
    block_queries: int = 16_384
    probe_queries: int = 200
    sample_rows: int = 8192


def _unpack_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    permutations = table["permutation"].combine_chunks()
    return (
        table["id"].to_numpy(),
        to_matrix(vectors, np.float64),
        to_matrix(permutations, PIVOT_DTYPE),
    )


class PermutationIndex:
    """A permutation index over ``size`` valid (id, vector) rows whose vectors have the same dimension."""

    def __init__(self, df: DataFrame, size: int, settings: IndexSettings) -> None:
        self._size, self._settings = size, settings
        sample = sample_vectors(df, size, settings.sample_rows)[1]
        self._pivots = choose_pivots(sample, max(settings.pivots, math.isqrt(size)))
        permutations = materialize(self._permuted(df))
        pivot_sizes = np.zeros(len(self._pivots), np.int64)
        for pivot_id, n_vectors in permutations.groupBy("home").count().collect():
            pivot_sizes[pivot_id] = n_vectors
        layout = self._layout = ShardLayout(
            self._pivots, pivot_sizes, settings.shard_rows
        )

        @arrow_udf("bigint")
        def get_shard(pivot_ids: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.shard_of(pivot_ids.to_numpy(), hashes.to_numpy()))

        self._rows = permutations.withColumn(
            "shard", get_shard.asNondeterministic()("home", xxhash64("id"))
        )

    def _permuted(self, df: DataFrame) -> DataFrame:
        pivots, depth = self._pivots, self._settings.depth

        def compute_permutations(vectors: pa.Array) -> pa.Array:
            nearest = nearest_pivots(to_matrix(vectors, np.float64), pivots, depth)
            packed = from_bytes(
                nearest, np.arange(len(vectors) + 1) * nearest[0].nbytes
            ).cast(pa.binary())
            return pa.StructArray.from_arrays(
                [packed, nearest[:, 0].astype(np.int64)], ["permutation", "home"]
            )

        deduplicated = df.groupBy("id").agg(F.min("vector").alias("vector"))
        permutation_expr = sub_batch_udf(
            compute_permutations, "struct<permutation: binary, home: bigint>"
        )("vector")
        return deduplicated.withColumn("seen", permutation_expr).select(
            "id", "vector", "seen.*"
        )

    def visits(self, queries: DataFrame, scan_budget: int) -> DataFrame:
        """Route each query to every ``shard`` of its nearest pivots, until those hold over ``scan_budget`` vectors."""
        layout = self._layout

        def route_queries(vectors: pa.Array) -> pa.Array:
            return pa.array(
                [
                    layout.shards_near(query, scan_budget)
                    for query in to_matrix(vectors, np.float64)
                ]
            )

        routed = self._permuted(queries).withColumn(
            "shard", sub_batch_udf(route_queries, "array<bigint>")("vector")
        )
        return materialize(routed).withColumn("shard", explode("shard"))

    def _answers(
        self, routed_queries: DataFrame, search_fn: Callable[..., tuple], schema: str
    ) -> DataFrame:
        """Apply ``search_fn`` to each shard's inverted files for every query routed to that shard."""
        n_pivots = len(self._pivots)
        n_partitions = shuffle_partitions(routed_queries.sparkSession)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(shard) and len(query_block)):
                return arrow_schema.empty_table()
            shard_index, (ids, *query_arrays) = InvertedFiles(
                *_unpack_rows(shard), n_pivots
            ), _unpack_rows(query_block)
            columns = list(
                zip(*map(partial(search_fn, shard_index), ids, *query_arrays))
            )
            return pa.table(
                [
                    np.repeat(ids, list(map(len, columns[0]))),
                    *map(np.concatenate, columns),
                ],
                schema=arrow_schema,
            )

        block_counts = routed_queries.groupBy("shard").agg(
            ceil(F.count("*") / self._settings.block_queries).alias("blocks")
        )
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        hashed_block = pmod(xxhash64("id"), "blocks")
        sides = []
        for df, block in ((self._rows, all_blocks), (routed_queries, hashed_block)):
            blocked = join_lookup(
                df, block_counts, ["shard"], ["id"], salts=1
            ).withColumn("block", block)
            sides.append(
                blocked.toDF(*blocked.columns)
                .repartition(n_partitions, "shard", "block")
                .groupBy("shard", "block")
            )
        return sides[0].cogroup(sides[1]).applyInArrow(search_shard, schema)

    def effort(
        self, queries: DataFrame, n_queries: int, count: int
    ) -> tuple[int, float]:
        """Estimate how many vectors to scan and what fraction of a shard to rerank.

        The allowed recall loss is split evenly between the two.
        """
        ids, probes = sample_vectors(queries, n_queries, self._settings.probe_queries)
        routed_to_all_shards = self.visits(
            queries.where(col("id").isin(ids.tolist())), self._size
        )
        shard_results = self._answers(
            routed_to_all_shards,
            partial(InvertedFiles.truth, count=count),
            _GROUND_TRUTH_SCHEMA,
        )
        ground_truth = top_n_per_key(
            shard_results, ["query_id"], [desc("score"), "id"], count
        ).collect()
        scan_offsets = dict(zip(ids.tolist(), map(self._layout.vectors_before, probes)))
        requirements = [
            (scan_offsets[row.query_id][row.home], row.share) for row in ground_truth
        ]
        scan_budget, rerank_fraction = np.quantile(
            requirements or [(1, 1)], math.sqrt(self._settings.recall), axis=0
        )
        return max(math.ceil(scan_budget), count), float(rerank_fraction)

    def search(self, queries: DataFrame, n_queries: int, count: int) -> DataFrame:
        """Return each query's top ``count`` results from every shard it is routed to."""
        scan_budget, rerank_fraction = self.effort(queries, n_queries, count)
        search_fn = partial(InvertedFiles.search, count=count, share=rerank_fraction)
        return self._answers(
            self.visits(queries, scan_budget), search_fn, _RESULT_SCHEMA
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query.

    Each row has ``query_id``, a 1-based ``rank``, the neighbour's integer id and ``score``. The score is the inner
    product of the original vectors in double precision; ties go to the smaller id. A row with the query's own id is
    excluded, and if there are fewer than ``count`` other rows, all are returned.

    A row in either input is skipped if its id is null, or its vector is null, empty, zero, or contains a null, NaN or
    infinity. The inner product is undefined across dimensions, so each dimension gets its own index. Rows with the
    same id and dimension are deduplicated, keeping the minimum vector. If either input is empty, so is the result.
    Other columns are ignored regardless of their names.
    """
    corpus, query_vectors = (
        df.select(id_and_vector(id_column, vector_column))
        for df in (embeddings, queries)
    )
    corpus_counts = count_by_dimension(corpus)
    query_counts = count_by_dimension(query_vectors)
    results = [empty_df(embeddings.sparkSession, _RESULT_SCHEMA)]
    for dimension in sorted(corpus_counts.keys() & query_counts.keys()):
        index = PermutationIndex(
            corpus.where(is_valid_vector(dimension)), corpus_counts[dimension], settings
        )
        results.append(
            index.search(
                query_vectors.where(is_valid_vector(dimension)),
                query_counts[dimension],
                count,
            )
        )
    return top_n_per_key(
        reduce(DataFrame.union, results), ["query_id"], [desc("score"), "id"], count
    ).select(
        "query_id", col("position").alias("rank"), col("id").alias(id_column), "score"
    )
