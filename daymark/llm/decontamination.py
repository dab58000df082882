"""Detect benchmark contamination in a corpus using only native Spark expressions.

Each item is split into sliding windows of words, represented as sets of word shingles with their offsets. A document
span matches a window if it contains enough of those shingles (all of them by default). Any match must then contain one
of the window's first few shingles under any fixed ordering, which allows prefix filtering (Chaudhuri, Ganti and
Kaushik, 2006). Ordering the rarest shingles first yields few candidates. Length and position filters prune some, and
the rest are verified word by word. Hashes only generate candidates, so collisions cost time but never change results.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from daymark.frames import with_computed
from daymark.operators.skew import join_lookup, materialize_and_check_broadcast
from daymark.scratch import ScratchSpace, store

# Non-alphanumeric ASCII characters delimit words. Java matches an explicit character list five times as fast as ranges.
_WORD = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)


def _words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z. Pure ASCII uses ``lower``, a much faster path than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translated
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _text(column: Column) -> Column:
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def _token(size: int) -> Column:
    """Hash the shingle of ``size`` words starting at ``position``."""
    return xxhash64(
        lit(size), *[get("words", col("position") + offset) for offset in range(size)]
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return the ``words`` of each distinct window per ``item_id``, keyed by their hash in ``window``."""
    words = F.slice("words", col("start"), window_words)
    return (
        with_computed(items, words=_words(col("text")))
        .filter(F.size("words") > 0)
        .withColumn(
            "start",
            explode(
                sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
            ),
        )
        .select(
            "item_id",
            words.alias("words"),
            unhex(sha2(array_join(words, " "), 224)).alias("window"),
        )
        .distinct()
    )


def _build_window_shingles(
    windows: DataFrame, sizes: Sequence[int], containment: Fraction
) -> DataFrame:
    """Return one row per window and ``offset``, with the shingle hash (``token``) and match count ``needed``."""
    size = least(F.size("words"), lit(max(sizes)))
    n_shingles = F.size("words") - size + 1
    min_matches = ceil(n_shingles * containment.numerator / containment.denominator)
    return (
        windows.select("window", "words")
        .distinct()
        .withColumn("position", explode(sequence(lit(0), n_shingles - 1)))
        .select(
            "window",
            col("words").alias("wanted"),
            col("position").alias("offset"),
            coalesce(*[when(size == n, _token(n)) for n in sizes]).alias("token"),
            size.alias("shingle_words"),
            n_shingles.alias("n_shingles"),
            min_matches.alias("needed"),
        )
    )


def _find_shingle_matches(
    texts: DataFrame, tokens: DataFrame, sizes: Sequence[int], window_words: int
) -> DataFrame:
    """Find each document ``position`` where one of ``tokens`` starts, with enough ``context`` to verify any window.

    If the tokens are small enough to broadcast, they are looked up during the corpus scan. Otherwise they are joined
    to the hashes of all positions, and only the matching positions are joined back to their documents.
    """
    tokens, can_broadcast = materialize_and_check_broadcast(tokens)
    tokenized = with_computed(texts, words=_words(col("text")))
    token = _token(sizes[0]) if len(sizes) == 1 else explode(array(*map(_token, sizes)))
    postings = tokenized.select(
        "*", posexplode("words").alias("position", "word")
    ).withColumn("token", token)
    if can_broadcast:
        matches = postings.join(broadcast(tokens), "token")
    else:
        postings = postings.select("document", "position", "token")
        positions = join_lookup(
            postings, tokens, ["token"], ["document", "position"], "left_semi"
        ).groupBy("document")
        positions = positions.agg(
            collect_set(struct("position", "token")).alias("places")
        )
        matches = with_computed(
            texts.join(positions, "document"), words=_words(col("text"))
        )
        matches = matches.select("*", inline("places"))
    context_start = greatest(col("position") - (window_words - max(sizes)), lit(0))
    context = F.slice(
        "words", context_start + 1, col("position") - context_start + window_words
    )
    context_columns = {
        "n_words": F.size("words"),
        "context": context,
        "context_start": context_start,
    }
    return matches.withColumns(context_columns).select(
        "document", "position", "token", *context_columns
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_matches: DataFrame
) -> DataFrame:
    """Select each window's ``n_shingles - needed + 1`` rarest shingles, then drop those absent from the corpus."""
    frequencies = shingle_matches.groupBy("token").agg(count("*").alias("sightings"))
    rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("sightings"), "token", "offset"
        )
    )
    in_prefix = col("rank") <= col("n_shingles") - col("needed") + 1
    ranked = shingles.join(frequencies, "token", "left").withColumn("rank", rank)
    return ranked.filter(in_prefix & col("sightings").isNotNull()).drop(
        "rank", "sightings"
    )


def _find_window_matches(shingle_matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each verified ``window`` match in a ``document``, with its ``start`` and exclusive ``end`` word index."""
    start = col("position") - col("offset")
    length = F.size("wanted")
    size = col("shingle_words")
    long_enough = col("n_words") >= length
    in_bounds = start.between(0, col("n_words") - length)
    candidate = F.slice("context", start - col("context_start") + 1, length)
    offsets = sequence(lit(1), "n_shingles")
    n_matching = F.size(
        F.filter(
            offsets, lambda i: F.slice(candidate, i, size) == F.slice("wanted", i, size)
        )
    )
    is_match = when(col("needed") == col("n_shingles"), candidate == col("wanted"))
    return (
        join_lookup(
            shingle_matches, prefixes, ["token"], spread_by=["document", "position"]
        )
        .filter(
            when(
                long_enough & in_bounds, is_match.otherwise(n_matching >= col("needed"))
            )
        )
        .select(
            "document", "window", start.alias("start"), (start + length).alias("end")
        )
    )


def _merge_matched_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` per document, sorting at most one row per word."""
    window_spec = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _collect_matched_item_ids(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the sorted ``item_ids`` whose windows match each document."""
    matched_windows = matches.select("document", "window").distinct()
    item_matches = join_lookup(
        matched_windows,
        windows.select("window", "item_id"),
        ["window"],
        spread_by=["document"],
    )
    return item_matches.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches a
    document span of the same length that has at least a ``containment`` fraction of its shingles at the same offsets.
    The output columns are ``n_words``; ``spans``, the merged matches as zero-based, end-exclusive word ranges;
    ``n_hit``, the number of words in those spans; the sorted ``item_ids`` that matched; and a ``contaminated`` flag.

    Null or empty texts in either input have no words, and long texts are not truncated. Every row is returned and
    evaluated on its own text, even if ids are null or duplicated. Items with the same id count as one item. Items with
    a null id contribute to spans but are omitted from ``item_ids``. Shingle frequency ties are broken by hash, which
    does not affect results. An empty benchmark flags no documents, and an empty corpus returns no rows. Other columns
    pass through, including nulls, unless an output column of the same name overwrites them.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "windows and shingles need a word, and containment must be above 0 and at most 1"
        )
    text = _text(documents[text_column])
    document_key = struct(
        documents[id_column].alias("key"), xxhash64(text).alias("version")
    )
    texts = documents.select(
        inline(array(struct(document_key.alias("document"), text.alias("text"))))
    )
    with ScratchSpace(documents.sparkSession, "contamination") as scratch:
        items = benchmark.select("item_id", _text(col("text")).alias("text"))
        windows = scratch.keep(_build_item_windows(items, window_words))
        sizes = sorted(
            windows.agg(
                collect_set(least(F.size("words"), lit(shingle_words)))
            ).first()[0]
        ) or [1]
        shingles = scratch.keep(
            _build_window_shingles(
                windows, sizes, Fraction(containment).limit_denominator(1000)
            )
        )
        shingle_matches = scratch.keep(
            _find_shingle_matches(
                texts, shingles.select("token").distinct(), sizes, window_words
            )
        )
        matches = scratch.keep(
            _find_window_matches(
                shingle_matches, _select_prefix_shingles(shingles, shingle_matches)
            )
        )
        hits = store(
            _merge_matched_spans(matches).join(
                _collect_matched_item_ids(matches, windows), "document"
            ),
            "contaminated",
        )

    # Compute the word count and join key before the join, so the text is not shuffled if the caller drops it.
    # The join key temporarily uses an output column name to avoid colliding with input columns.
    n_words = regexp_count(text, lit(_WORD)).cast("bigint")
    keyed_documents = documents.drop("item_ids").withColumns(
        {"n_words": n_words, "spans": document_key}
    )
    hits = hits.select(struct("*").alias("item_ids"))
    spans, item_ids = (
        coalesce(col("item_ids")[name], array()) for name in ("spans", "item_ids")
    )
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return keyed_documents.join(
        hits, col("spans") == col("item_ids.document"), "left"
    ).withColumns(
        {
            "spans": spans,
            "item_ids": item_ids,
            "n_hit": n_hit,
            "contaminated": F.size(spans) > 0,
        }
    )
