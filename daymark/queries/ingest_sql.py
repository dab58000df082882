"""DuckDB reference SQL for the parsing and ingestion queries."""

from daymark.queries.shared_sql import (
    NOW,
    NUMBER_TYPES,
    SAMPLE_VALUE,
    from_ms,
    json_number,
    label_json,
    last_value_map,
    midnight_ms,
    slashed_date,
    sorted_entries,
    valid_json,
)

_REQUEST_SAMPLES = f"""
SELECT request_id, endpoint_path, received_at, series_pos, label_map,
    coalesce(label_map['__name__'], '') AS metric_name,
    (generate_subscripts(samples, 1) - 1)::INT AS sample_pos,
    unnest(samples).value AS value, unnest(samples).timestamp AS timestamp_ms
FROM (
    SELECT *, {last_value_map("names", "label_values")} AS label_map
    FROM (
        SELECT *, series.samples AS samples,
            [pair.name FOR pair IN series.labels] AS names, [pair.value FOR pair IN series.labels] AS label_values
        FROM (
            SELECT request_id, endpoint_path, received_at, unnest(timeseries) AS series,
                (generate_subscripts(timeseries, 1) - 1)::INT AS series_pos
            FROM write_requests)))
"""


def _validate_samples(samples_sql: str) -> str:
    return f"""
    SELECT *, {label_json("label_map", "job", "biz_date")} AS labels,
        CASE WHEN job = '' THEN 'missing job label'
            WHEN timestamp_ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'invalid submission timestamp'
            WHEN biz_date_raw = '' THEN 'missing biz_date label'
            WHEN biz_date IS NULL THEN 'invalid biz_date format'
            WHEN delay_ms NOT BETWEEN 0 AND 31536000000 THEN 'out of allowed window' END AS reason,
        ({midnight_ms("biz_date")} + delay_ms // 365)::BIGINT AS metric_ms
    FROM (
        SELECT *, coalesce(label_map['job'], '') AS job, coalesce(label_map['biz_date'], '') AS biz_date_raw,
            {slashed_date("biz_date_raw")} AS biz_date, timestamp_ms::HUGEINT - {midnight_ms("biz_date")} AS delay_ms
        FROM ({samples_sql}))
    """


def _latest_values(validated_sql: str, tiebreaker: str) -> str:
    return f"""
    SELECT job, metric_name, labels, biz_date, value,
        {from_ms("timestamp_ms")} AS submission_ts, {from_ms("metric_ms")} AS metric_ts
    FROM ({validated_sql}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY job, metric_name, labels, biz_date
        ORDER BY timestamp_ms DESC, {tiebreaker}) = 1
    """


VALIDATED_REQUESTS = _validate_samples(_REQUEST_SAMPLES)

FLATTEN_WRITE_REQUESTS = f"""
SELECT request_id, series_pos, sample_pos, metric_name, label_map['job'] AS job,
    label_map['biz_date'] AS biz_date_raw, {label_json("label_map")} AS labels, value, timestamp_ms
FROM ({_REQUEST_SAMPLES})
"""

INGEST_WRITE_REQUESTS = _latest_values(
    VALIDATED_REQUESTS, "request_id DESC, series_pos DESC, sample_pos DESC"
)

_STORE_SUBMISSIONS = """
SELECT coalesce(metric_name, '') AS metric_name, value, epoch_ms(ts) AS timestamp_ms,
    CASE WHEN store_samples.metric_name IS NULL THEN labels
        ELSE map_concat(labels, MAP {'__name__': store_samples.metric_name}) END AS label_map
FROM store_samples WHERE labels['biz_date'] IS NOT NULL AND metric_name IS DISTINCT FROM 'converter_day_wm'
"""

MIGRATE_STORE_HISTORY = f"""
SELECT *, lead(value) OVER ranked AS superseded_value,
    CASE WHEN superseded_value IS NULL THEN origin || '_only' WHEN superseded_value = value THEN 'same'
        ELSE 'differs' END AS comparison
FROM (
    SELECT *, 'ingest' AS origin FROM ({INGEST_WRITE_REQUESTS})
    UNION ALL SELECT *, 'store' FROM ({_latest_values(_validate_samples(_STORE_SUBMISSIONS), "value DESC")}))
WINDOW ranked AS (PARTITION BY job, metric_name, labels, biz_date ORDER BY submission_ts DESC, origin)
QUALIFY row_number() OVER ranked = 1
"""

INGEST_REJECTED_SAMPLES = f"""
SELECT request_id, series_pos, sample_pos, reason, endpoint_path, received_at, metric_name, job, biz_date_raw,
    {label_json("label_map")} AS labels, value, timestamp_ms
FROM ({VALIDATED_REQUESTS}) WHERE reason IS NOT NULL
"""

INGEST_SERIES_DICTIONARY = f"""
SELECT *, row_number() OVER (ORDER BY job, metric_name, labels) AS metric_id
FROM (
    SELECT job, metric_name, labels, {label_json("label_map")} AS first_seen_labels, received_at AS created_at
    FROM ({VALIDATED_REQUESTS}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY job, metric_name, labels ORDER BY request_id, series_pos, sample_pos) = 1)
"""

# Omit the final formatted line because the engines format numbers differently.
FORWARDED_SAMPLES = rf"""
SELECT request_id, series_pos, sample_pos,
    metric_name || '{{' || array_to_string([
        pair.key || '="' || replace(replace(replace(pair.value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
        FOR pair IN {sorted_entries("label_map", "biz_date")}], ',') || '}}' AS series_text,
    value, metric_ms AS timestamp_ms
FROM ({VALIDATED_REQUESTS}) WHERE reason IS NULL
"""

_NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
_ESCAPED_TEXT_PATTERN = r'(?:[^"\\]|\\[\\"n])*'
_LABEL_PAIR_PATTERN = f'{_NAME_PATTERN}="{_ESCAPED_TEXT_PATTERN}"'
_LINE_PATTERN = rf"^({_NAME_PATTERN})(?:\{{({_LABEL_PAIR_PATTERN}(?:,{_LABEL_PAIR_PATTERN})*)?\}})? +({SAMPLE_VALUE})(?: +([0-9]{{1,11}}))?$"

_EXPOSITION_SAMPLES = rf"""
SELECT line_id, valid, CASE WHEN valid THEN part.name END AS metric_name,
    CASE WHEN valid THEN {last_value_map("names", "label_values")} END AS label_map,
    TRY_CAST(part.number AS DOUBLE) AS value, TRY_CAST(part.seconds AS BIGINT) * 1000 AS sent_ms
FROM (
    SELECT line_id, regexp_extract(text, '{_LINE_PATTERN}', ['name', 'pairs', 'number', 'seconds']) AS part,
        regexp_matches(text, '{_LINE_PATTERN}') AS valid,
        regexp_extract_all(coalesce(part['pairs'], ''), '({_NAME_PATTERN})="({_ESCAPED_TEXT_PATTERN})"', 1) AS names,
        [coalesce(array_to_string([
            CASE WHEN piece = '\n' THEN chr(10) WHEN piece[1] = '\' THEN piece[2] ELSE piece END
            FOR piece IN regexp_extract_all(escaped, '\\.|[^\\]+')], ''), '')
         FOR escaped IN regexp_extract_all(coalesce(part['pairs'], ''), '({_NAME_PATTERN})="({_ESCAPED_TEXT_PATTERN})"', 2)] AS label_values
    FROM (SELECT line_id, trim(line, ' ') AS text FROM exposition_lines)
    WHERE text <> '' AND NOT starts_with(text, '#'))
"""

PARSE_EXPOSITION_LINES = f"""
SELECT line_id, valid, metric_name, {label_json("label_map")} AS labels, value, {from_ms("sent_ms")} AS ts
FROM ({_EXPOSITION_SAMPLES})
"""

INGEST_EXPOSITION_LINES = _latest_values(
    _validate_samples(
        f"SELECT *, coalesce(sent_ms, epoch_ms({NOW})) AS timestamp_ms FROM ({_EXPOSITION_SAMPLES}) WHERE valid"
    ),
    "line_id DESC",
)

EXPORT_SAMPLES = f"""
WITH readable AS MATERIALIZED (
    SELECT line_id, document FROM (SELECT line_id, {valid_json("line")} AS document FROM export_lines)
    WHERE json_type(document, '$.metric') = 'OBJECT' AND json_extract_string(document, '$.metric.__name__') <> ''
        AND json_type(document, '$.values') = 'ARRAY' AND json_type(document, '$.timestamps') = 'ARRAY'
        AND list_has_all(['VARCHAR'], json_type(document, '$.metric.*'))
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
            json_type(document, '$.values[*]') || json_type(document, '$.timestamps[*]'))),
paired AS (
    SELECT line_id, json_extract(document, '$.metric')::MAP(VARCHAR, VARCHAR) AS label_map,
        unnest(range(json_array_length(document, '$.values')::BIGINT))::INT AS sample_pos,
        unnest(json_extract(document, '$.values')::DOUBLE[]) AS value,
        trunc(unnest(json_extract(document, '$.timestamps')::DOUBLE[]))::BIGINT AS timestamp_ms
    FROM readable)
SELECT *, label_map['__name__'] AS metric_name, label_map['job'] AS job, label_map['biz_date'] AS biz_date_raw
FROM paired WHERE value IS NOT NULL AND timestamp_ms IS NOT NULL
"""

PARSE_EXPORT_LINES = f"""
SELECT line_id, sample_pos, metric_name, job, biz_date_raw, {label_json("label_map", "__name__")} AS labels,
    value, timestamp_ms
FROM ({EXPORT_SAMPLES})
"""

RESPONSE_POINTS = f"""
WITH entries AS (
    SELECT response_id, run_id, job_id, unnest(listed) AS entry, (generate_subscripts(listed, 1) - 1)::INT AS series_pos
    FROM (
        SELECT *, json_extract({valid_json("body")}, '$.data.result[*]') AS listed FROM range_responses
        WHERE json_extract_string({valid_json("body")}, '$.status') = 'success')),
pairs AS (
    SELECT response_id, run_id, job_id, series_pos, label_map,
        unnest(listed) AS pair, (generate_subscripts(listed, 1) - 1)::INT AS sample_pos
    FROM (
        SELECT *, TRY_CAST(json_extract(entry, '$.metric') AS MAP(VARCHAR, VARCHAR)) AS label_map,
            json_extract(entry, '$.values[*]') AS listed
        FROM entries)
    WHERE label_map['__name__'] <> '')
SELECT response_id, run_id, series_pos, sample_pos, coalesce(nullif(label_map['job'], ''), job_id) AS job,
    label_map['__name__'] AS metric_name, {label_json("label_map", "__name__", "job")} AS labels,
    {from_ms("round(json_extract(pair, '$[0]')::DOUBLE * 1000)::BIGINT")} AS ts,
    json_extract_string(pair, '$[1]')::DOUBLE AS value
FROM pairs
WHERE {json_number("pair", "'$[0]'")} BETWEEN -62135596800 AND 253402300799 AND json_type(pair, '$[1]') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(pair, '$[1]'), '{SAMPLE_VALUE}')
"""

PARSE_RANGE_RESPONSES = f"SELECT * EXCLUDE (run_id) FROM ({RESPONSE_POINTS})"

_ISO_DATE_PATTERN = r"^(\d{4}-\d\d-\d\d)([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$"

UNPIVOT_SOURCE_RECORDS = f"""
WITH records AS (
    SELECT response_id, feed, requested_date, unnest(listed) AS record,
        (generate_subscripts(listed, 1) - 1)::INT AS record_pos
    FROM (
        SELECT *, {valid_json("body")} AS document,
            CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]') ELSE [document] END AS listed
        FROM source_responses WHERE http_status = 200)),
fields AS (
    SELECT *, unnest(json_keys(record)) AS name, unnest(json_extract(record, '$.*')) AS content
    FROM records
    WHERE json_type(record) = 'OBJECT' AND coalesce(requested_date = TRY_CAST(
        regexp_extract(json_extract_string(record, '$.business_date'), '{_ISO_DATE_PATTERN}', 1) AS DATE), true))
SELECT response_id, record_pos, 'feed_data_' || name AS metric_name, feed, requested_date AS business_date,
    content::DOUBLE AS value
FROM fields WHERE json_type(content) IN {NUMBER_TYPES}
"""
