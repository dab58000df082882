"""Synthetic texts and vectors, plus reference implementations of tokenization, connected components and a trie."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces,   three   and a tail  ",
    "It's we'll they'd O'Neil's 'quoted' ''ll",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|endoftext",
    "naïve café e\u0301 İstanbul ΟΔΟΣ ﬁne ß \u00a0 x\u2003 y\u3000\n z\x85 ",
    "東京は日本の首都です。人口は多い！ 😀👩‍👩‍👧 \U0010ffff",
    "nul\x00byte \x1c \x7f",
    "1234567890 3.14159 1,000,000!!! ... ?!",
    "line one.\n\n\nline two.\r\n  indented:\n\t- item",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 64,
    [None] + [1.0] * 63,
    [np.nan] + [1.0] * 63,
    [np.inf] + [1.0] * 63,
    [1.0] * 3,
]


def make_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_removed] = make_random_words(rng, num_added)
    return words


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).coalesce(2)


def embeddings(
    spark: SparkSession,
    vectors: Sequence,
    labels: Sequence | None = None,
    ids: Sequence | None = None,
):
    table = pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(
                [None if vector is None else list(vector) for vector in vectors],
                pa.list_(pa.float32()),
            ),
            "label": pa.array(
                [0] * len(vectors) if labels is None else labels, pa.int32()
            ),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a null ``blank`` column and, for each space-separated name, a literal column containing that name."""
    return df.withColumns(
        {
            "blank": lit(None).cast("string"),
            **{name: lit(name) for name in names.split()},
        }
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def group_conversation_turns(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    conversations = defaultdict(tuple)
    filled = [
        (conv_id, -np.inf if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(filled):
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    """Compute the expected trie report rows by listing the conversations that share each prefix."""
    ids_by_prefix, nodes = defaultdict(list), []
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[conversations[conv_id][:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_chars = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1])
            for path in subtree
            if path
        )
        terminal_digest = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
            ).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        num_leaves = sum(path not in parents for path in subtree)
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                len(conv_ids),
                parents.count(prefix),
                num_leaves,
                saved_chars,
                terminal_digest,
            )
        )
    return sorted(nodes)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_threshold_lines(rng: random.Random) -> list[str]:
    """Generate synthetic lines, each followed by a near-duplicate with every fifth word changed."""
    lines = []
    for size in [*range(5, 65, 5)] * 20:
        words = make_random_words(rng, size)
        lines += [
            words,
            [word + "x" * (pos % 5 == 2) for pos, word in enumerate(words)],
        ]
    return list(map(" ".join, lines))
