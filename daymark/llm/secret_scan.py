"""Detect and redact credentials using fixed patterns and likelihood scores from learned formats."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from daymark.llm.automata import Automata
from daymark.llm.batches import sub_batch_udf, text_or_empty
from daymark.llm.starter_labels import starter_credentials

# Maps each kind to a pattern whose capture group is the secret, and the secret's minimum length.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Candidates are runs of credential characters, plus their segments between dots, slashes and plus signs.
# A secret format gets its own candidate pattern if it has examples that neither pattern fully matches.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9+/_-]={0,2}"
_CANDIDATE_PREFILTER = r"[A-Za-z0-9+/_.-]{20}"
_CANDIDATE_PART_PATTERN = re.compile(r"[A-Za-z0-9_-]{20,}")
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)

type Span = tuple[str, int, int, float | None]
# The Span fields, followed by the start offset of the full match.
type _Find = tuple[str, int, int, float | None, int]


def _iter_matches(
    texts: pa.Array, pattern: str, prefilter: str | None = None
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row, match) pairs. Arrow's faster regex engine first filters texts by ``prefilter`` or ``pattern``."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter or pattern)
    ).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _build_char_class(characters: Iterable[str]) -> str:
    """Build a character class for Arrow and ``re``. As in the automata, any letter or digit expands to all of them."""
    charset = set(characters)
    symbols = "".join(
        f"\\x{ord(char):02x}" if char.isascii() else char
        for char in sorted(charset - _ALPHANUMERIC)
    )
    return f"[A-Za-z0-9{symbols}]" if charset & _ALPHANUMERIC else f"[{symbols}]"


def _shape(values: list[str]) -> tuple[str, str]:
    """Derive a pattern and its prefilter from the values' minimum length, alphabet, and first and last characters."""
    # Exclude padding from the alphabet, otherwise the name before an equals sign would be part of the match.
    bodies = [value.rstrip("=") or value for value in values]
    max_padding = max(len(value) - len(body) for value, body in zip(values, bodies))
    min_length = min(map(len, bodies))
    first_class, last_class = (
        _build_char_class(body[index] for body in bodies) for index in (0, -1)
    )
    body_class = _build_char_class("".join(bodies))
    pattern = f"{first_class}{body_class}{{{min_length - 1},}}(?<={last_class})={{0,{max_padding}}}"
    return pattern, f"{body_class}{{{min(min_length, 20)}}}"


class SecretGrammar:
    """Per-format automata trained on labelled (format, value, is_secret) examples.

    A candidate's score is the log-likelihood ratio of its best secret format to its best benign format. Candidates
    scoring at least ``min_score`` are secrets. For a short or unusual secret format, every maximal run matching the
    alphabet and minimum length of its examples is a candidate, so similar benign examples are also required.
    """

    def __init__(
        self, examples: Iterable[tuple[str, str, bool]], min_score: float = 12.0
    ) -> None:
        values, secret_formats = defaultdict(list), set()
        for name, value, is_secret in examples:
            values[name].append(value)
            if is_secret:
                secret_formats.add(name)
        if (
            not secret_formats
            or secret_formats == values.keys()
            or secret_formats & FIXED_PATTERNS.keys()
        ):
            raise ValueError(
                f"examples of secret and of harmless formats are needed, not named {[*FIXED_PATTERNS]}"
            )
        self.automata = Automata(values)
        self._min_score = min_score
        self._is_secret = np.array([name in secret_formats for name in values])
        matches_default = re.compile(
            f"{_CANDIDATE_PATTERN}|{_CANDIDATE_PART_PATTERN.pattern}"
        ).fullmatch
        secret_samples = [list(filter(None, values[name])) for name in secret_formats]
        self._shapes = sorted(
            {
                _shape(samples)
                for samples in secret_samples
                if not all(map(matches_default, samples))
            }
        )

    @classmethod
    def learn(
        cls, labelled: DataFrame, max_examples: int = 20_000, min_score: float = 12.0
    ) -> SecretGrammar:
        """Train on at most ``max_examples`` distinct rows without nulls, sampled by hash."""
        examples_df = (
            labelled.select("format", "value", "is_secret").dropna().distinct()
        )
        return cls(
            examples_df.orderBy(xxhash64("value"), *examples_df.columns)
            .limit(max_examples)
            .collect(),
            min_score,
        )

    def judge(self, candidates: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the most likely secret format and the score for each candidate."""
        likelihoods = self.automata.log_likelihoods(candidates)
        secret_likelihoods = np.where(self._is_secret, likelihoods, -np.inf)
        scores = secret_likelihoods.max(axis=1) - likelihoods[:, ~self._is_secret].max(
            axis=1
        )
        return [
            self.automata.formats[index] for index in secret_likelihoods.argmax(axis=1)
        ], scores

    def _finds(self, texts: pa.Array) -> list[list[_Find]]:
        findings = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in FIXED_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[1]) >= min_length:
                    findings[row].append((kind, *match.span(1), None, match.start()))
        candidates = {
            (row, *match.span()): match[0]
            for row, run in _iter_matches(
                texts, _CANDIDATE_PATTERN, _CANDIDATE_PREFILTER
            )
            for match in (
                run,
                *_CANDIDATE_PART_PATTERN.finditer(run.string, *run.span()),
            )
        }
        for shape_pattern, prefilter in self._shapes:
            candidates |= {
                (row, *match.span()): match[0]
                for row, match in _iter_matches(texts, shape_pattern, prefilter)
            }
        for (row, start, end), kind, score in zip(
            candidates, *self.judge(list(candidates.values()))
        ):
            if score >= self._min_score:
                findings[row].append((kind, start, end, score, start))
        return [_drop_nested_spans(spans) for spans in findings]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's secret spans sorted by start, excluding learned spans nested in another span."""
        return [
            [finding[:4] for finding in findings] for findings in self._finds(texts)
        ]

    def judged_spans(
        self, texts: pa.Array
    ) -> list[list[tuple[str, int, int, str, float, int]]]:
        """Return all ``spans`` as (kind, start, end, most likely secret format, score, match start)."""
        findings, values = self._finds(texts), []
        for row, spans in enumerate(findings):
            text = texts[row].as_py() if spans else ""
            values += [text[start:end] for _, start, end, *_ in spans]
        predictions = zip(*self.judge(values))
        return [
            [(*span[:3], *next(predictions), span[4]) for span in spans]
            for spans in findings
        ]


def _drop_nested_spans(spans: list[_Find]) -> list[_Find]:
    filtered_spans, max_end = [], 0
    for span in sorted(
        spans,
        key=lambda span: (span[1], -np.inf if span[0] in FIXED_PATTERNS else -span[2]),
    ):
        if span[0] in FIXED_PATTERNS or span[2] > max_end:
            filtered_spans.append(span)
            max_end = max(max_end, span[2])
    return filtered_spans


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, max_end = [], 0
    for _, start, end, _ in spans:
        if start > max_end or not parts:
            parts += [text[max_end:start], placeholder]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


@cache
def starter_grammar() -> SecretGrammar:
    """Return a grammar for common, publicly documented credential formats."""
    return SecretGrammar(starter_credentials())


def find_secrets(
    documents: DataFrame, grammar: SecretGrammar, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each secret's kind, start and end (zero-based code points, end exclusive).

    Each entry also has its most likely learned ``format`` and that format's ``score``, which distinguishes real keys
    from placeholders matched by a fixed pattern. Entries are sorted by start, then in ``FIXED_PATTERNS`` order with
    learned kinds last.

    For assignments, the span covers the value and ``match_start`` is the keyword's offset; for other kinds it equals
    the start. Texts are scanned in full, without a shuffle. Null and empty texts have no secrets, duplicate rows get
    identical results, and empty input gives empty output. Other columns pass through, including nulls; an existing
    ``secrets`` column is overwritten.
    """
    scan_udf = sub_batch_udf(
        lambda texts: pa.array(grammar.judged_spans(texts), pa.list_(_SPAN_TYPE)),
        "array<struct<kind: string, start: bigint, end: bigint, format: string, score: double, match_start: bigint>>",
    )
    return documents.withColumn("secrets", scan_udf(text_or_empty(text_column)))


def redact_secrets(
    documents: DataFrame,
    grammar: SecretGrammar,
    text_column: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Redact the spans detected by ``find_secrets``, using one placeholder for adjacent or overlapping spans.

    Long texts are scanned in full. Null and empty texts are left unchanged, as are all other columns. Duplicate rows
    get identical results, and empty input gives empty output.
    """

    def redact(texts: pa.Array) -> pa.Array:
        rows = zip(texts, grammar.spans(texts))
        return pa.array(
            [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in rows
            ],
            "str",
        )

    redacted_text = sub_batch_udf(redact, "string")(text_or_empty(text_column))
    return documents.withColumn(text_column, coalesce(redacted_text, text_column))
