"""Build a trie of conversation prefixes to measure how much text a prefix cache would save, and where.

Each distinct prefix of turns is a node, keyed by its smallest member ``conv_id`` and its ``depth``. Texts are hashed
to digests on read, and no step holds a whole conversation or all the members of a node in memory.

Subtree totals are rolled up in bands of depths. A node contributes only to ancestors within its own band. The band
roots form a trie that is ``band_height`` times shallower and is rolled up recursively, and their final totals are
then propagated to the band above. Each node therefore explodes into at most ``band_height`` rows, and the number of
rounds is logarithmic in the length of the longest conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    substring,
    unhex,
    when,
    xxhash64,
)

from daymark.functions.numbers import floor_div
from daymark.operators.skew import join_lookup, with_row_number
from daymark.scratch import ScratchSpace, store

BAND_HEIGHT = 32
_BLOCK_TURNS = 4096
_SALTS = 1024
_HALVES = ("high", "low")
_TOTALS = ("n_leaves", "saved_tokens")
_NODE = ["conv_id", "depth"]


@dataclass(frozen=True)
class PrefixTrie:
    """The ``nodes`` of a trie and the ``paths`` that conversations take through it.

    ``nodes`` has ``conv_id``, ``depth``, ``parent_conv_id``, the member count ``n_convs``, ``n_children``, and the
    ``n_chars`` and ``digest`` of the node's last turn. It also has the subtree totals ``n_leaves`` and
    ``saved_tokens``, the number of characters that members after the first need not resend.

    ``paths`` has one row per ``conv_id`` and 0-based ``depth``, with the ``node_conv_id`` of the node at that depth.
    """

    nodes: DataFrame
    paths: DataFrame

    def endings(self) -> DataFrame:
        """Return each conversation, as ``member``, with the ``conv_id`` and ``depth`` of its terminal node."""
        terminal_node = max_by("node_conv_id", "depth").alias("conv_id"), F.max(
            "depth"
        ).alias("depth")
        return self.paths.groupBy(col("conv_id").alias("member")).agg(*terminal_node)

    def shared_turns(self, turns: DataFrame) -> DataFrame:
        """Return the non-root nodes shared by several conversations, with their last turn's ``role`` and ``text``."""
        shared = self.nodes.filter(col("n_convs") > 1)
        return join_lookup(
            shared,
            _lookup_turn_texts(shared, _normalize_turns(turns)),
            ["digest"],
            spread_by=_NODE,
        )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    content = concat_ws(":", length("role"), "role", "text")
    digest = substring(unhex(sha2(content, 256)), 1, 16)
    return (
        turns.select("conv_id", "turn", role, text)
        .dropna(subset="conv_id")
        .withColumn("digest", digest)
    )


def _lookup_turn_texts(digests: DataFrame, filled: DataFrame) -> DataFrame:
    """Look up the role and text for each ``digest`` in ``digests`` from the normalized turns in ``filled``."""
    matched = join_lookup(
        filled,
        digests.select("digest").distinct(),
        ["digest"],
        ["conv_id", "turn"],
        "left_semi",
    )
    return matched.select("digest", "role", "text").distinct()


def _rank_turns(filled: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each turn's ``depth``, ``digest`` and ``n_chars``. Only texts needed to break a tie are sorted."""
    steps = scratch.keep(
        filled.select(
            "conv_id", "turn", "digest", length("text").cast("bigint").alias("n_chars")
        )
    )
    turn_key = xxhash64("conv_id", "turn").alias("place")
    content_hash = xxhash64("digest")
    ties = scratch.keep(
        steps.groupBy(turn_key)
        .agg((F.min(content_hash) < F.max(content_hash)).alias("tied"))
        .filter("tied")
    )
    if ties.isEmpty():
        return with_row_number(steps, ["conv_id"], ["turn"], "depth")
    tied_turns = join_lookup(
        steps.select("digest", turn_key), ties, ["place"], ["digest"], "left_semi"
    )
    tiebreakers = with_row_number(
        _lookup_turn_texts(tied_turns, filled), [], ["role", "text"], "order"
    ).select("digest", "order")
    steps_with_order = join_lookup(
        steps, tiebreakers, ["digest"], ["conv_id", "turn"], "left"
    )
    return with_row_number(steps_with_order, ["conv_id"], ["turn", "order"], "depth")


def _with_prefix_hashes(steps: DataFrame) -> DataFrame:
    """Add a 128-bit prefix hash: the running XOR of a hash of each turn and its depth.

    XOR is order-independent, so a long conversation is hashed in blocks and only block totals are combined serially.
    """
    turn_hashes = {
        half: xxhash64("depth", substring("digest", 1 + 8 * i, 8))
        for i, half in enumerate(_HALVES)
    }
    steps = steps.withColumns(
        {**turn_hashes, "block": floor_div(col("depth") - 1, _BLOCK_TURNS)}
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    block_prefixes = (
        steps.groupBy("conv_id", "block")
        .agg(
            count("*").alias("turns"), *[bit_xor(half).alias(half) for half in _HALVES]
        )
        .filter(col("turns") == _BLOCK_TURNS)
        .withColumns(
            {f"earlier_{half}": bit_xor(half).over(conv_window) for half in _HALVES}
        )
        .withColumn("block", col("block") + 1)
        .drop("turns", *_HALVES)
    )
    return steps.join(block_prefixes, ["conv_id", "block"], "left").withColumns(
        {
            half: bit_xor(half)
            .over(block_window)
            .bitwiseXOR(coalesce(f"earlier_{half}", lit(0)))
            for half in _HALVES
        }
    )


def _build_paths(hashed_steps: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return a row per turn and per conversation root, with its node's smallest member id and member count.

    The root and common first turns are hot keys. To avoid skew, members are aggregated per salt, a window over the
    few partial aggregates gives the node totals, and each member joins back on its salted key.
    """
    zero = lit(0).cast("bigint")
    roots = conv_ids.withColumns(dict.fromkeys(["depth", "n_chars", *_HALVES], zero))
    path_rows = hashed_steps.select(*roots.columns, "digest").unionByName(
        roots, allowMissingColumns=True
    )
    path_rows = path_rows.withColumn("salt", pmod(F.hash("conv_id"), lit(_SALTS)))
    salted_key = ["depth", *_HALVES, "salt"]
    node_window = Window.partitionBy("depth", *_HALVES)
    node_stats = (
        path_rows.groupBy(*salted_key)
        .agg(F.min("conv_id").alias("smallest"), count("*").alias("size"))
        .withColumns(
            {
                "node_conv_id": F.min("smallest").over(node_window),
                "n_convs": F.sum("size").over(node_window),
            }
        )
    )
    return path_rows.join(node_stats, salted_key).select(
        *_NODE, "node_conv_id", "n_convs", "n_chars", "digest"
    )


def _with_ancestors(paths: DataFrame, stride: int, height: int) -> DataFrame:
    """Return the nodes at every ``stride``-th depth, with ancestor ids up to the nearest band root in ``above``.

    Ancestors are read from the path of the node's smallest member. A band root is also the last level of the band above.
    """
    level = floor_div(col("depth"), stride)
    node_band = floor_div(level, height)
    parent_band = floor_div(level - 1, height)
    ancestor_window = (
        Window.partitionBy("conv_id", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        paths.filter(col("depth") % stride == 0)
        .withColumn("band", explode(sequence(parent_band, node_band)))
        .withColumn(
            "above", reverse(collect_list("node_conv_id").over(ancestor_window))
        )
        .filter((col("band") == parent_band) & (col("conv_id") == col("node_conv_id")))
        .drop("band", "node_conv_id")
    )


def _roll_up_to_ancestors(
    nodes: DataFrame, distances: Column, stride: int
) -> DataFrame:
    """Add each node's totals to its ancestors at the given ``distances``, where 0 is the node itself."""
    distance = col("up")
    conv_id = coalesce(get("above", distance - 1), "conv_id")
    depth = col("depth") - distance.cast("bigint") * stride
    contributions = nodes.withColumn("up", explode(distances)).withColumns(
        {"conv_id": conv_id, "depth": depth}
    )
    return contributions.groupBy(*_NODE).agg(
        *[F.sum(name).alias(name) for name in _TOTALS]
    )


def _compute_subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    stride: int,
    height: int,
    max_depth: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute subtree totals, given the ``_with_ancestors`` output for this stride with each node's own values."""
    is_band_root = col("depth") % (stride * height) == 0
    n_ancestors = size("above")
    root_totals = _roll_up_to_ancestors(
        nodes, array(when(is_band_root, 0).otherwise(n_ancestors)), stride
    )
    if stride * height <= max_depth:
        contracted = (
            _with_ancestors(paths, stride * height, height)
            .select(*_NODE, "above")
            .join(root_totals, _NODE)
        )
        root_totals = _compute_subtree_totals(
            scratch.keep(contracted), paths, stride * height, height, max_depth, scratch
        )
    band_roots = (
        nodes.filter(is_band_root).select(*_NODE, "above").join(root_totals, _NODE)
    )
    contributors = (
        nodes.filter(~is_band_root).select(*band_roots.columns).union(band_roots)
    )
    return _roll_up_to_ancestors(
        contributors, sequence(lit(0), greatest(n_ancestors - 1, lit(0))), stride
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text). ``conversations`` may add ids with no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text; a duplicate row counts as another
    turn. A null role or text is treated as empty, and long texts are compared in full. Rows with a null ``conv_id``
    are dropped. If there are no conversations, the trie has no nodes, not even a root. Other columns are ignored
    regardless of their names.
    """
    if band_height < 2:
        raise ValueError("band_height must be at least 2")
    with ScratchSpace(turns.sparkSession, "trie") as scratch:
        steps = _rank_turns(_normalize_turns(turns), scratch)
        conv_ids = steps.filter(col("depth") == 1).select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(
                conversations.select("conv_id").dropna()
            ).distinct()
        paths = store(_build_paths(_with_prefix_hashes(steps), conv_ids), "trie-paths")

        linked_nodes = _with_ancestors(paths, 1, band_height).withColumn(
            "parent_conv_id", get("above", 0)
        )
        parent_key = col("parent_conv_id").alias("conv_id"), (col("depth") - 1).alias(
            "depth"
        )
        child_counts = linked_nodes.groupBy(*parent_key).agg(
            count("*").alias("n_children")
        )
        node_metrics = {
            "n_leaves": (col("n_children") == 0).cast("bigint"),
            "saved_tokens": (col("n_convs") - 1) * col("n_chars"),
        }
        nodes = scratch.keep(
            linked_nodes.join(child_counts, _NODE, "left")
            .fillna(0, ["n_children"])
            .withColumns(node_metrics)
        )
        max_depth = nodes.agg(F.max("depth")).first()[0] or 0
        totals = _compute_subtree_totals(
            nodes, paths, 1, band_height, max_depth, scratch
        )
        node_attributes = nodes.select(
            *_NODE, "parent_conv_id", "n_convs", "n_children", "n_chars", "digest"
        )
        return PrefixTrie(
            store(node_attributes.join(totals, _NODE), "trie-nodes"),
            paths.select(*_NODE, "node_conv_id"),
        )
