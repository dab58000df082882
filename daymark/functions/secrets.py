"""Flatten nested JSON settings and mask secret values."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    overlay,
    pandas_udf,
    repeat,
    struct,
    to_json,
    transform,
    when,
)

from daymark.functions.labels import labels_from_pairs

# A setting is treated as a secret if its lowercased leaf key contains any of these keywords.
SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "token",
    "key",
    "secret",
    "auth",
    "cred",
    "session",
    "bearer",
    "jwt",
    "client_id",
    "salt",
    "hash",
    "checksum",
)


def json_leaves(text: Column) -> Column:
    """Flatten a JSON document into an array of leaf structs: ``path``, nearest ``key``, ``kind`` and ``text``.

    The traversal runs in Python because nesting depth is unbounded and numbers must keep their original
    formatting, which Spark's JSON types discard. A malformed document produces an empty array.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def walk(node, path: tuple[str, ...], key: str):
        if isinstance(node, dict):
            for name, child in node.items():
                yield from walk(child, (*path, name), name)
        elif isinstance(node, list):
            for index, child in enumerate(node):
                yield from walk(child, (*path, str(index)), key)
        elif isinstance(node, tuple):
            yield ".".join(path), key, *node
        else:
            yield ".".join(path), key, type(node).__name__, (
                node if isinstance(node, str) else json.dumps(node)
            )

    @pandas_udf("array<array<string>>")
    def extract_leaves(documents: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder(
            parse_int=lambda digits: ("int", digits),
            parse_float=lambda digits: ("float", digits),
            parse_constant=reject_constant,
        )

        def flatten_document(document: str | None) -> list[list[bytes]]:
            try:
                leaves = walk(decoder.decode(document or ""), (), "")
                return [
                    [field.encode(errors="replace") for field in leaf]
                    for leaf in leaves
                ]
            except (ValueError, RecursionError):
                return []

        return documents.map(flatten_document)

    field_names = ("path", "key", "kind", "text")
    return transform(
        extract_leaves(text),
        lambda leaf: struct(*[leaf[i].alias(n) for i, n in enumerate(field_names)]),
    )


def is_secret(leaf: Column, extra_words: Sequence[str] = ()) -> Column:
    """Check whether a ``json_leaves`` entry is a secret based on its own key. Ancestor keys are ignored."""
    return lower(leaf["key"]).rlike(
        "|".join(re.escape(word.lower()) for word in (*SECRET_WORDS, *extra_words))
    )


def mask_secret_value(leaf: Column, extra_words: Sequence[str] = ()) -> Column:
    """Return a leaf's text, masking secret strings with asterisks and replacing other secrets with their type."""
    text, mask_char = leaf["text"], lit("*")
    length = F.length(text)
    return (
        when(~is_secret(leaf, extra_words), text)
        .when(
            (leaf["kind"] != "str") | (length == 0),
            concat(lit("<"), leaf["kind"], lit(">")),
        )
        .when(length <= 4, repeat(mask_char, length))
        .otherwise(overlay(text, repeat(mask_char, length - 4), 3))
    )


def to_masked_json(leaves: Column, extra_words: Sequence[str] = ()) -> Column:
    """Serialize ``json_leaves`` output to a flat JSON object keyed by dotted path, with secrets masked."""
    pairs = transform(
        leaves, lambda leaf: struct(leaf["path"], mask_secret_value(leaf, extra_words))
    )
    return to_json(labels_from_pairs(pairs))
