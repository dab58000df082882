"""Remove duplicate and near-duplicate lines from a corpus using only native Spark expressions.

Each line is normalised to its lowercase words; lines with the same word sequence form one variant. Variants that share
a SimHash block are linked if their edit similarity, computed on the unhashed words, meets the threshold. An exhaustive
search then adds the edges between components that SimHash missed. Only the first occurrence in the corpus of each
connected component is kept.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from daymark.frames import empty_df, with_computed
from daymark.llm.line_edits import with_other_prefix, parity, filter_similar_pairs
from daymark.llm.line_prefixes import merge_components_by_prefix
from daymark.llm.line_simhash import group_by_simhash
from daymark.scratch import ScratchSpace, store

_WORD = r"[\p{L}\p{N}\p{M}]+"


def _words(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD), 0)


def extract_line_variants(texts: DataFrame) -> DataFrame:
    """Return one row per variant in ``texts`` (document, text): ``id``, ``first`` occurrence and hashed ``words``."""
    lines = (
        texts.select(
            "document", posexplode(split("text", "\n")).alias("position", "line")
        )
        .transform(with_computed, words=_words(col("line")))
        .filter(size("words") > 0)
        .withColumns(
            {
                "digest": xxhash64("words"),
                "words": transform("words", lambda word: F.hash(word)),
            }
        )
    )
    return (
        lines.groupBy("digest", "words")
        .agg(F.min(struct("document", "position")).alias("first"))
        .select(monotonically_increasing_id().alias("id"), "first", "words")
        .withColumns({"n_words": size("words"), "parity": parity(col("words"))})
    )


def _load_original_words(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Reload these variants' space-separated ``words`` from their first occurrences, to avoid storing every line."""
    locations = variants.groupBy("first.document").agg(
        collect_list(struct("id", "first.position")).alias("wanted")
    )
    matched_texts = with_computed(
        texts.join(locations, "document"), lines=split("text", "\n")
    )
    lines = (
        matched_texts.select("lines", inline("wanted"))
        .select("id", get("lines", "position").alias("line"))
        .distinct()
    )
    return lines.select("id", array_join(_words(col("line")), " ").alias("words"))


def _group_variants(
    variants: DataFrame,
    texts: DataFrame,
    max_edit_ratio: Fraction,
    exhaustive: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected ``component`` of each variant with a detected near-duplicate."""
    if not max_edit_ratio:
        return empty_df(variants.sparkSession, "id bigint, component bigint")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        if (pairs := scratch.keep(pairs)).isEmpty():
            return pairs
        candidate_ids = pairs.select(
            explode(array("id", "other_id")).alias("id")
        ).distinct()
        with ScratchSpace(variants.sparkSession, "line-words") as word_scratch:
            words = word_scratch.keep(
                _load_original_words(
                    variants.join(candidate_ids, "id", "left_semi"), texts
                )
            )
            with_words = pairs.join(words, "id").join(
                with_other_prefix(words, "id", "words"), "other_id"
            )
            with_words = with_words.withColumns(
                {name: split(name, " ") for name in ("words", "other_words")}
            )
            return scratch.keep(
                filter_similar_pairs(with_words, max_edit_ratio).select(
                    "id", "other_id"
                )
            )

    eligible = variants.filter(
        (col("n_words") + 1) * max_edit_ratio.numerator >= max_edit_ratio.denominator
    )
    components = group_by_simhash(eligible, max_edit_ratio, verify_pairs, scratch)
    return (
        merge_components_by_prefix(
            eligible, components, max_edit_ratio, verify_pairs, scratch
        )
        if exhaustive
        else components
    )


def _get_retained_positions(variants: DataFrame, components: DataFrame) -> DataFrame:
    """Return, per ``document``, the ``positions`` of lines that are the first occurrence in their component."""
    singletons = variants.join(components, "id", "left_anti").select("first.*")
    representatives = (
        variants.join(components, "id")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    # A document's lines are spread across partitions, so partial aggregation before the shuffle would only add a sort.
    retained_lines = (
        singletons.union(representatives)
        .select("document.*", "position")
        .repartition("version", "key")
    )
    document_positions = retained_lines.groupBy("version", "key").agg(
        collect_list("position").alias("positions")
    )
    return document_positions.select(
        struct("key", "version").alias("document"), "positions"
    )


def deduplicate_lines(
    documents: DataFrame,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str = "n_lines_removed",
    exhaustive: bool = True,
) -> DataFrame:
    """Keep the line with the lowest id and position in each duplicate group, and count removed lines per document.

    Two lines are in the same group if and only if they are transitively connected by pairs whose word-level edit
    similarity is at least ``similarity``. SimHash finds about 99% of near-duplicates in prose, and the ``exhaustive``
    search finds the rest. That search is quadratic in the number of partially similar lines that also share a rare
    word; disabling it is faster but misses those remaining matches.

    Lines with no letters or digits are always kept. Every row is returned: text becomes empty if all its lines are
    removed, and null or empty text is unchanged. Long texts and lines are not truncated. Null ids sort first, and
    texts with the same id are ordered by hash. Duplicate rows count as one document and get the same result. Empty
    input gives empty output. Other columns pass through unchanged, including nulls; an existing ``count_column`` is
    overwritten.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    text = documents[text_column].cast("string")
    max_edit_ratio = 1 - Fraction(similarity).limit_denominator(1000)
    document_key = struct(
        documents[id_column].alias("key"), xxhash64(text).alias("version")
    )
    texts = documents.select(
        inline(array(struct(document_key.alias("document"), text.alias("text"))))
    )
    with ScratchSpace(documents.sparkSession, "lines") as scratch:
        variants = scratch.keep(extract_line_variants(texts))
        components = _group_variants(
            variants, texts, max_edit_ratio, exhaustive, scratch
        )
        retained = store(_get_retained_positions(variants, components), "kept-lines")

    def rebuild_text(lines: Column) -> Column:
        first_positions = coalesce(retained["positions"], array())
        other_positions = array_except(
            sequence(lit(0), array_size(lines) - 1), first_positions
        )
        positions = sort_array(
            concat(
                first_positions,
                F.filter(other_positions, lambda i: ~get(lines, i).rlike(_WORD)),
            )
        )
        cleaned_text = array_join(
            transform(positions, lambda position: get(lines, position)), "\n"
        )
        return struct(
            cleaned_text.alias("text"),
            (array_size(lines) - array_size(positions)).alias("removed"),
        )

    # Stage the result in count_column, which is overwritten anyway, to avoid a column name collision.
    result = explode(transform(array(split(text, "\n")), rebuild_text))
    joined = documents.join(
        retained, document_key == retained["document"], "left"
    ).withColumn(count_column, result)
    return joined.drop(retained["document"], retained["positions"]).withColumns(
        {
            text_column: col(count_column)["text"],
            count_column: coalesce(col(count_column)["removed"], lit(0)).cast("bigint"),
        }
    )
