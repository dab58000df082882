"""Join-based connected components (Liu and Tarjan, "Simple Concurrent Connected Components Algorithms")."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    stack,
    when,
)

from daymark.operators.skew import with_row_number
from daymark.scratch import ScratchSpace

_EDGES_PER_TASK = 250_000


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return oriented.filter(col("high") != col("low"))


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``id`` that has a neighbour in the materialized ``edges`` with the smallest id in its ``component``.

    In each iteration, a node takes the smallest id in its neighbourhood as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints, until only stars remain.
    Path lengths halve with each iteration. Adjacency lists are never collected: the minimum is partially aggregated
    before the shuffle, and Spark splits joins that are skewed by a high-degree node.
    """
    n_tasks = 1 + edges.count() // _EDGES_PER_TASK
    edges = _orient_edges(edges, *edges.columns)
    while True:
        neighbours = edges.select(
            stack(lit(2), "high", "low", "low", "high").alias("id", "other")
        )
        parent = least("id", F.min("other"))
        in_star = (parent == col("id")) | (parent == F.max("other"))
        parents = scratch.keep(
            neighbours.groupBy("id")
            .agg(parent.alias("parent"), in_star.alias("in_star"))
            .coalesce(n_tasks)
        )
        if parents.filter(~col("in_star")).isEmpty():
            return parents.select("id", col("parent").alias("component"))
        for end in ("high", "low"):
            edges = edges.join(
                parents.select(
                    col("id").alias(end), col("parent").alias(f"above_{end}")
                ),
                end,
            )
        new_src = when(col("above_high") == col("low"), col("high")).otherwise(
            col("above_high")
        )
        edges = scratch.keep(
            _orient_edges(edges, new_src, "above_low").distinct().coalesce(n_tasks)
        )


def merge_components(
    components: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``components`` updated with a materialized table of additional edges."""
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), scratch)
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``, defaulting to the id itself for isolated nodes."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


class Nodes:
    """Graph nodes with unique ids, built from a materialized table with one row per content ``digest``.

    ``rows`` preserves each original ``id`` as ``given_id``. If any ids are duplicated, all rows are renumbered in
    ``given_id`` order, so the smallest id in a component still maps to the smallest original id.
    """

    def __init__(self, df: DataFrame, scratch: ScratchSpace) -> None:
        self.rows = df.withColumn("given_id", col("id"))
        self._renumbered = (
            not df.groupBy("id").count().filter(col("count") > 1).isEmpty()
        )
        if self._renumbered:
            self.rows = scratch.keep(
                with_row_number(self.rows.drop("id"), [], ["given_id", "digest"], "id")
            )

    def placed_in(self, components: DataFrame) -> DataFrame:
        """Return the rows with ``component`` set to the smallest original id in their connected component."""
        labelled = with_component(self.rows, components)
        if not self._renumbered:
            return labelled
        id_mapping = self.rows.select(
            col("id").alias("component"), col("given_id").alias("name")
        )
        return (
            labelled.join(id_mapping, "component")
            .withColumn("component", col("name"))
            .drop("name")
        )


def filter_multi_component_buckets(
    members: DataFrame, components: DataFrame, weight: Column, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of each ``bucket`` that spans multiple components and so still has pairs to compare.

    Each such pair includes an ``outsider``, a member outside the bucket's highest-weight component. ``inside`` is
    the total weight of that component, and ``outside`` is the total weight of the others.
    """
    labelled = with_component(members, components)
    component_weights = labelled.groupBy("bucket", "component").agg(
        F.sum(weight).alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        max_by("component", "weight").alias("heaviest"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    labelled = labelled.join(
        scratch.keep(bucket_stats.filter(col("outside") > 0)), "bucket"
    )
    return labelled.withColumn("outsider", col("component") != col("heaviest")).drop(
        "heaviest"
    )
