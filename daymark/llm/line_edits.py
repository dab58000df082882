"""Word-level edit similarity between lines: a cheap bound for pruning, and exact verification."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    bit_count,
    call_function,
    char,
    coalesce,
    col,
    concat,
    decode,
    find_in_set,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from daymark.frames import with_computed

WIDE_PARTS = tuple(f"parity{i}" for i in range(8))
_PIECE_WORDS = 1024
# Maximum number of word positions that ``char`` can encode as distinct characters.
_SHORT_WORDS = 255


def floor_fraction(count: Column, share: Fraction) -> Column:
    """Return ``count * share``, rounded down."""
    return floor(count.cast("bigint") * share.numerator / share.denominator).cast("int")


def with_other_prefix(df: DataFrame, *names: str) -> DataFrame:
    """Prefix the given columns with ``other_`` for use as the right side of a pairwise join."""
    return df.withColumnsRenamed({name: f"other_{name}" for name in names})


def parity(hashes: Column) -> Column:
    """Compute a 64-bit parity signature in which each word hash flips one bit."""

    def flip_bit(acc: Column, word_hash: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), word_hash)
        )

    return aggregate(hashes, lit(0).cast("bigint"), flip_bit)


def wide_parity(hashes: Column) -> dict[str, Column]:
    """Compute a 512-bit parity signature as named columns; 64 bits cannot distinguish lines of hundreds of words."""

    def compute_part(index: int) -> Column:
        return parity(
            F.filter(
                hashes, lambda word_hash: shiftrightunsigned(word_hash, 29) == index
            )
        )

    return {name: compute_part(index) for index, name in enumerate(WIDE_PARTS)}


def may_be_similar(
    max_edit_ratio: Fraction, parity_columns: Iterable[str] = ("parity",)
) -> Column:
    """Build a candidate pair filter with no false negatives.

    A word substitution flips at most two parity bits, and an insertion or deletion flips one.
    """
    max_edits = floor_fraction(greatest("n_words", "other_n_words"), max_edit_ratio)
    length_diff = F.abs(col("n_words") - col("other_n_words"))
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}"))) for name in parity_columns
    )
    return (length_diff <= max_edits) & (
        hamming_distance <= 2 * max_edits - length_diff
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def occurrences(hashes: Column) -> Column:
    """Tag each word hash with its occurrence index, so set intersection gives the multiset overlap of two lines."""

    def number_occurrences(sorted_hashes: Column) -> Column:
        def encode_run(start: Column, end: Column) -> Column:
            base = shiftleft(get(sorted_hashes, start).cast("bigint"), 32)
            return sequence(base, base + (end - start - 1))

        def encode_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: encode_run(zeroifnull(get(run_ends, i - 1)), end),
            )

        positions = sequence(lit(1), size(sorted_hashes))
        run_ends = F.filter(
            positions,
            lambda end: ~get(sorted_hashes, end - 1).eqNullSafe(
                get(sorted_hashes, end)
            ),
        )
        return flatten(_evaluate_once(run_ends, encode_runs))

    return _evaluate_once(sort_array(hashes), number_occurrences)


def _spelling(words: Column) -> Column:
    """Encode each word as one character using its dense rank, so distinct words get distinct characters."""

    def rank_words(entries: Column) -> Column:
        def get_word(index: Column) -> Column:
            return get(entries, index)["word"]

        def expand_ranks(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, rank: array_repeat(
                    rank, end - zeroifnull(get(run_ends, rank - 1))
                ),
            )

        run_ends = F.filter(
            sequence(lit(1), size(entries)),
            lambda end: ~get_word(end - 1).eqNullSafe(get_word(end)),
        )
        return zip_with(
            entries,
            flatten(_evaluate_once(run_ends, expand_ranks)),
            lambda entry, rank: entry["at"] * 2**32 + rank,
        )

    def to_code_point(packed_rank: Column) -> Column:
        return lpad(F.hex(0x10000 + packed_rank % 2**32), 8, "0")

    entries = sort_array(
        transform(
            words, lambda word, index: struct(word.alias("word"), index.alias("at"))
        )
    )
    return decode(
        unhex(
            array_join(
                transform(
                    sort_array(_evaluate_once(entries, rank_words)), to_code_point
                ),
                "",
            )
        ),
        "UTF-32",
    )


def _encode_words_as_chars(words: Column, line: Column) -> Column:
    """Encode each word as one character using its first position in a short ``line``, which avoids a sort.

    Words missing from ``line`` all map to one character. None of them can match, so the edit distance to ``line`` is
    unaffected. Words never contain commas, and searching a comma-separated string is much faster than an array.
    """

    def encode_positions(line_csv: Column) -> Column:
        return transform(
            words, lambda word: char(find_in_set(word, line_csv).cast("bigint"))
        )

    return array_join(_evaluate_once(array_join(line, ","), encode_positions), "")


def _within(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether the edit distance between two encoded lines is at most ``max_edits``.

    Long lines are first compared chunk by chunk, which gives an upper bound on the distance in linear time.
    """
    max_length = greatest(length(left), length(right))

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + levenshtein(
            substring(left, start, _PIECE_WORDS), substring(right, start, _PIECE_WORDS)
        )

    upper_bound = aggregate(
        sequence(lit(1), max_length, lit(_PIECE_WORDS)), lit(0), add_chunk_distance
    )
    exact_check = call_function("levenshtein", left, right, max_edits) >= 0
    return (
        when(max_length <= _PIECE_WORDS, exact_check)
        .when(upper_bound <= max_edits, True)
        .otherwise(exact_check)
    )


def filter_similar_pairs(pairs: DataFrame, max_edit_ratio: Fraction) -> DataFrame:
    """Keep pairs whose edit distance is at most ``max_edit_ratio`` times the length of the longer line.

    Compares ``words`` with ``other_words``. Most pairs skip the Levenshtein computation: either few enough positions
    differ, or too many words of one line are missing from the other.
    """
    left = col("words")
    right = col("other_words")
    max_edits = col("allowed")
    encoded = col("both")
    n_mismatches = size(
        array_remove(zip_with(left, right, lambda x, y: x.eqNullSafe(y)), True)
    )
    fast_path_result = when(n_mismatches <= max_edits, True).when(
        size(array_except(left, right)) > max_edits, False
    )
    all_words = concat(left, right)
    encode_expr = when(
        size(left) <= _SHORT_WORDS, _encode_words_as_chars(all_words, left)
    ).otherwise(_spelling(all_words))
    return (
        pairs.withColumn(
            "allowed", floor_fraction(greatest(size(left), size(right)), max_edit_ratio)
        )
        .transform(with_computed, evident=fast_path_result)
        .transform(with_computed, both=when(isnull("evident"), encode_expr))
        .filter(
            coalesce(
                "evident",
                _within(
                    F.left(encoded, size(left)),
                    F.right(encoded, size(right)),
                    max_edits,
                ),
            )
        )
        .select(*pairs.columns)
    )
