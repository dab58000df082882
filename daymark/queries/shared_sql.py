"""DuckDB SQL expressions shared by several queries."""

NOW = "TIMESTAMPTZ '2026-03-18 09:00:00+00'"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
SAMPLE_VALUE = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]Inf"


def utc_day(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def midnight_ms(day: str) -> str:
    """Return SQL for the start of a date in epoch milliseconds."""
    return f"epoch_ms(({day})::TIMESTAMP)"


def from_ms(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"make_timestamptz((({ms}) * 1000)::BIGINT)"


def rounded_up_ms(ts: str, step_ms: int) -> str:
    """Return SQL that rounds a timestamp up to a multiple of ``step_ms``, in epoch milliseconds."""
    return f"(ceil(epoch_us({ts}) / {step_ms * 1000}.0)::BIGINT * {step_ms})"


def in_last_days(days: int) -> str:
    """Return a SQL predicate that checks whether ``ts`` is within the ``days`` days ending at ``NOW``."""
    return f"(ts > {NOW} - INTERVAL {days * 24} HOUR AND ts <= {NOW})"


def slashed_date(text: str, date_format: str = "%d/%m/%Y") -> str:
    """Return SQL that parses a slash-separated date, day first by default. Invalid dates become null."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND NOT ends_with({text}, '0000') THEN try_strptime({text}, '{date_format}')::DATE END"""


def sorted_entries(labels: str, *without: str) -> str:
    """Return SQL for a label map's entries sorted by name, excluding the names in ``without``."""
    return f"list_sort([e FOR e IN map_entries({labels}) IF NOT list_contains({list(without)}::VARCHAR[], e.key)])"


def label_json(labels: str, *without: str) -> str:
    """Return SQL that serializes a label map as canonical JSON, excluding the names in ``without``."""
    return f"to_json(map_from_entries({sorted_entries(labels, *without)}))::VARCHAR"


def last_value_map(keys: str, values: str) -> str:
    """Return SQL that builds a map from two lists, keeping the last value for duplicate keys."""
    return f"""map_from_entries([(n, list_reverse({values})[list_position(list_reverse({keys}), n)])
        FOR n IN list_distinct({keys})])"""


def valid_json(text: str) -> str:
    """Return SQL that casts text to JSON, or null if malformed. Rejects bare NaN and Infinity, which DuckDB allows."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '', 'g')"""
    return f"CASE WHEN NOT regexp_matches({without_strings}, '(?i)nan|inf') THEN TRY_CAST({text} AS JSON) END"


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts the JSON number at ``path``, or null if there is none."""
    is_number = f"json_type({document}, {path}) IN {NUMBER_TYPES}"
    return f"CASE WHEN {is_number} THEN json_extract({document}, {path})::DOUBLE END"


CATALOG = f"""
SELECT job_idx, metric_id, job_id AS job, metric_name, {label_json("label_map")} AS labels, label_map
FROM (SELECT *, metric_labels::JSON::MAP(VARCHAR, VARCHAR) AS label_map FROM metric_catalog)
"""

_MATCHER_PATTERN = '[A-Za-z_][A-Za-z0-9_]*(?:=~|!~|!=|=)"[^"]*"'
_MATCHER_GROUPS_PATTERN = r'(\w+)(=~|!~|!=|=)"([^"]*)"'
_METRIC_NAME_PATTERN = "[A-Za-z_:][A-Za-z0-9_:]*"


def with_matchers(relation: str) -> str:
    """Return SQL that selects rows with a valid ``selection_value`` and adds its parsed ``matchers``."""
    return f"""
    SELECT * FROM (
        SELECT *, [regexp_extract(m, '{_MATCHER_GROUPS_PATTERN}', ['label', 'op', 'operand']) FOR m IN regexp_extract_all(
            regexp_replace(tight, '^({_METRIC_NAME_PATTERN})', '__name__="\\1"'), '{_MATCHER_PATTERN}')] AS matchers
        FROM (
            SELECT *, regexp_replace(replace(selection_value, '''', '"'), '("[^"]*")| +', '\\1', 'g') AS tight
            FROM {relation})
        WHERE tight <> '' AND regexp_full_match(tight, '({_METRIC_NAME_PATTERN})?(\\{{{_MATCHER_PATTERN}(,{_MATCHER_PATTERN})*\\}})?'))
    WHERE list_bool_and([m.op IN ('=', '!=') OR TRY(regexp_full_match('', m.operand)) IS NOT NULL FOR m IN matchers])
    """


def labels_match(labels: str) -> str:
    """Return a SQL predicate that checks whether a label map satisfies all of the row's ``matchers``."""
    label_value = f"coalesce({labels}[m.label], '')"
    return f"""list_bool_and([
        CASE WHEN m.op IN ('=', '!=') THEN {label_value} = m.operand ELSE TRY(regexp_full_match({label_value}, m.operand)) END
            = (m.op IN ('=', '=~')) FOR m IN matchers])"""
