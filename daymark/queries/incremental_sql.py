"""DuckDB reference SQL for the incremental jobs and their work plans."""

from daymark.queries.ingest_sql import (
    EXPORT_SAMPLES,
    RESPONSE_POINTS,
    UNPIVOT_SOURCE_RECORDS,
)
from daymark.queries.shared_sql import (
    CATALOG,
    NOW,
    from_ms,
    in_last_days,
    label_json,
    labels_match,
    midnight_ms,
    slashed_date,
    valid_json,
    with_matchers,
)

_SOURCE_WATERMARKS = f"""
SELECT labels['job'] AS job, trunc(first(value ORDER BY ts DESC, value DESC))::BIGINT AS watermark_ms
FROM store_samples WHERE metric_name = 'converter_source_wm' AND isfinite(value) AND {in_last_days(30)} GROUP BY ALL
"""

CONVERTIBLE_SAMPLES = f"""
SELECT line_id, job, metric_name, {label_json("label_map", "__name__", "job", "biz_date")} AS labels, biz_date_raw,
    {midnight_ms(slashed_date("biz_date_raw"))} // 1000 AS opens, {slashed_date("biz_date_raw")} AS biz_date,
    value, timestamp_ms AS source_ms
FROM ({EXPORT_SAMPLES}) WHERE job <> '' AND biz_date IS NOT NULL
"""

CONVERT_BUSINESS_DATES = f"""
WITH latest AS (
    SELECT * FROM ({CONVERTIBLE_SAMPLES}) WHERE source_ms <= epoch_ms({NOW})
    QUALIFY row_number() OVER (
        PARTITION BY job, metric_name, labels, biz_date_raw ORDER BY source_ms DESC, value DESC) = 1),
day_marks AS (
    SELECT labels['job'] AS job, labels['biz_date'] AS iso_date,
        trunc(first(value ORDER BY ts DESC, value DESC))::BIGINT AS last_second
    FROM store_samples WHERE metric_name = 'converter_day_wm' AND isfinite(value) AND {in_last_days(30)} GROUP BY ALL),
numbered AS (
    SELECT *, biz_date::VARCHAR AS iso_date,
        row_number() OVER (PARTITION BY job, biz_date ORDER BY source_ms, metric_name, labels, biz_date_raw) AS n
    FROM latest LEFT JOIN ({_SOURCE_WATERMARKS}) USING (job)
    WHERE coalesce(source_ms > watermark_ms, source_ms >= epoch_ms({NOW}) - 2592000000))
SELECT job || '_converted' AS job, metric_name, labels, biz_date_raw, value, source_ms,
    {from_ms("least(greatest(opens - 1, last_second) + n, opens + 86399) * 1000")} AS ts
FROM numbered LEFT JOIN day_marks USING (job, iso_date)
"""


def _duration(setting: str, default: int) -> str:
    text = f"lower(trim(json_extract_string(settings, '$.{setting}')))"
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,9}}[dhm]?') THEN rtrim({text}, 'dhm')::BIGINT
        * CASE right({text}, 1) WHEN 'd' THEN 86400 WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END ELSE {default} END"""


CONVERTER_READ_WINDOWS = f"""
WITH latest AS (
    SELECT job_id, {valid_json("config_json")} AS settings FROM job_executions WHERE job_type = 'converter'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, execution_id DESC) = 1),
sources AS (
    SELECT DISTINCT job_id, trim(unnest(string_split(json_extract_string(settings, '$.jobs'), ',')), ' ') AS job,
        {_duration("source_overlap_duration", 600)} AS overlap_s,
        {_duration("source_initial_lookback", 2592000)} AS lookback_s
    FROM latest WHERE json_type(settings, '$.jobs') = 'VARCHAR')
SELECT job_id, job AS source_job, overlap_s, lookback_s, watermark_ms,
    CASE WHEN watermark_ms IS NULL THEN lookback_s
        ELSE greatest(1, epoch_ms({NOW}) // 1000 - floor(watermark_ms / 1000)::BIGINT + overlap_s) END AS window_s
FROM sources LEFT JOIN ({_SOURCE_WATERMARKS}) USING (job) WHERE job <> ''
"""

_JOB_BIZ_DATES = """
SELECT job_id, biz_date FROM (SELECT DISTINCT job_id FROM extraction_log),
    (SELECT DATE '2026-02-16' + range::INT AS biz_date FROM range(31)) WHERE isodow(biz_date) <= 5
"""

_DAY_SAMPLES = f"""
SELECT * FROM ({_JOB_BIZ_DATES}) JOIN store_samples
    ON labels['job'] = job_id AND labels['biz_date'] = strftime(biz_date, '%d/%m/%Y')
WHERE epoch_ms(ts) >= {midnight_ms("biz_date")} AND ts <= TIMESTAMPTZ '2026-03-19 00:00:00+00'
"""

DAYS_TO_REFRESH = f"""
SELECT job_id, biz_date, logged_ts, store_ts, logged_ts IS NULL OR coalesce(store_ts > logged_ts, false) AS refresh
FROM ({_JOB_BIZ_DATES})
LEFT JOIN (
    SELECT job_id, biz_date, max_data_timestamp AS logged_ts FROM extraction_log
    QUALIFY row_number() OVER (PARTITION BY job_id, biz_date ORDER BY execution_timestamp DESC) = 1
) USING (job_id, biz_date)
LEFT JOIN (SELECT job_id, biz_date, max(ts) AS store_ts FROM ({_DAY_SAMPLES}) GROUP BY ALL) USING (job_id, biz_date)
"""

EXTRACT_BUSINESS_DAYS = f"""
WITH closing AS (
    SELECT * FROM ({_DAY_SAMPLES}) JOIN ({DAYS_TO_REFRESH}) USING (job_id, biz_date)
    WHERE refresh AND labels['auid'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric_name, {label_json("labels")} ORDER BY ts DESC, value DESC) = 1)
SELECT job_id, biz_date, closing.labels['auid'] AS auid, coalesce(metric_name, 'unknown') AS metric_name,
    {label_json("closing.labels", "job", "source", "auid", "biz_date")} AS labels, ts,
    TRY_CAST(value::VARCHAR AS DECIMAL(20, 8)) AS value
FROM closing
QUALIFY bool_and(isfinite(closing.value) AND abs(closing.value) < 1e12) OVER (PARTITION BY job_id, biz_date)
"""

EXTRACT_RESUME_POINTS = f"""
SELECT job_id, selection_value, max(run_id) AS latest_run_id, first(status ORDER BY run_id DESC) AS latest_status,
    max(run_id) FILTER (last_timestamp IS NOT NULL) AS resume_run_id,
    coalesce(arg_max(last_timestamp, run_id), {NOW} - INTERVAL 720 HOUR) AS resume_from
FROM selector_runs WHERE run_kind = 'extract' GROUP BY ALL
"""

POINT_EXISTS = f"""EXISTS (
    SELECT 1 FROM metric_points AS old JOIN ({CATALOG}) AS entry USING (job_idx, metric_id)
    WHERE entry.job = written.job AND entry.metric_name = written.metric_name AND entry.labels = written.labels
        AND old.metric_timestamp = written.metric_timestamp)"""

EXTRACT_SERIES_INCREMENTAL = f"""
WITH named AS (SELECT *, {label_json("labels")} AS identity FROM store_samples WHERE metric_name <> ''),
series AS (
    SELECT metric_name, identity, map_concat(any_value(labels), MAP {{'__name__': metric_name}}) AS full_labels
    FROM named GROUP BY metric_name, identity),
steps AS (
    SELECT job_id, metric_name, identity,
        unnest(generate_series(epoch_us(resume_from), epoch_us({NOW}), 3600000000)) AS step_us
    FROM ({with_matchers(f"({EXTRACT_RESUME_POINTS})")}), series WHERE {labels_match("full_labels")}),
written AS (
    SELECT coalesce(named.labels['job'], job_id) AS job, metric_name, {label_json("named.labels", "job")} AS labels,
        make_timestamptz(step_us) AS metric_timestamp, first(value ORDER BY ts DESC, value DESC) AS metric_value
    FROM steps JOIN named USING (metric_name, identity)
    WHERE epoch_us(ts) > step_us - 3600000000 AND epoch_us(ts) <= step_us GROUP BY 1, 2, 3, 4)
SELECT *, {POINT_EXISTS} AS replaced FROM written
"""

_DUE_DAYS = f"""
WITH marks AS (
    SELECT labels['job'] AS feed, first(value ORDER BY ts DESC, value DESC) AS seconds
    FROM store_samples WHERE metric_name = 'collector_watermark' AND {in_last_days(90)} GROUP BY ALL),
feeds AS (
    SELECT feed, CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
        THEN DATE '1970-01-01' + floor(seconds / 86400)::INT END AS watermark
    FROM (SELECT DISTINCT feed FROM source_responses) LEFT JOIN marks USING (feed))
SELECT feed, watermark, due_day FROM feeds, (SELECT DATE '2026-03-17' - range::INT AS due_day FROM range(7))
WHERE isodow(due_day) <= 5 AND (due_day = DATE '2026-03-17' OR coalesce(due_day > watermark, true))
"""

COLLECTOR_WORK_PLAN = f"""
SELECT feed, due_day - back::INT AS day, watermark, bool_or(back = 0) AS due
FROM ({_DUE_DAYS}), range(3) AS earlier(back) WHERE isodow(due_day - back::INT) <= 5 GROUP BY ALL
"""

COLLECT_SOURCE_RECORDS = f"""
SELECT feed, business_date, record_pos, metric_name,
    json_object('business_date', business_date::VARCHAR, 'job', feed, 'source', 'rest')::VARCHAR AS labels,
    value, {from_ms(midnight_ms("business_date"))} AS ts
FROM ({UNPIVOT_SOURCE_RECORDS})
WHERE response_id IN (
    SELECT max(response_id) FROM source_responses JOIN ({_DUE_DAYS}) USING (feed)
    WHERE requested_date = due_day GROUP BY feed, due_day)
"""

ASSIGN_SERIES_IDS = f"""
WITH known AS (SELECT job_idx, metric_id, job, metric_name, labels FROM ({CATALOG})),
unseen AS (SELECT job, metric_name, labels FROM ({RESPONSE_POINTS}) EXCEPT SELECT job, metric_name, labels FROM known),
jobs AS (
    SELECT job, min(job_idx) AS job_idx FROM known GROUP BY job
    UNION ALL
    SELECT job, (SELECT coalesce(max(job_idx), 0) FROM known) + row_number() OVER (ORDER BY job)
    FROM (SELECT job FROM unseen EXCEPT SELECT job FROM known))
SELECT *, false AS is_new FROM known
UNION ALL
SELECT job_idx, coalesce(last_id, 0) + row_number() OVER (PARTITION BY job_idx ORDER BY metric_name, labels, job),
    job, metric_name, labels, true
FROM unseen JOIN jobs USING (job)
LEFT JOIN (SELECT job_idx, max(metric_id) AS last_id FROM known GROUP BY job_idx) USING (job_idx)
"""

DEDUPLICATED_POINTS = f"""
SELECT job, metric_name, labels, ts AS metric_timestamp, value AS metric_value, run_id FROM ({RESPONSE_POINTS})
QUALIFY row_number() OVER (
    PARTITION BY job, metric_name, labels, ts ORDER BY response_id DESC, series_pos DESC, sample_pos DESC) = 1
"""

UPSERT_METRIC_POINTS = f"""
WITH ids AS (
    SELECT * FROM ({ASSIGN_SERIES_IDS})
    QUALIFY row_number() OVER (PARTITION BY job, metric_name, labels ORDER BY job_idx, metric_id) = 1),
arriving AS (
    SELECT job_idx, metric_id, metric_timestamp, metric_value, run_id
    FROM ({DEDUPLICATED_POINTS}) JOIN ids USING (job, metric_name, labels))
SELECT job_idx, metric_id, metric_timestamp, coalesce(arriving.metric_value, old.metric_value) AS metric_value,
    coalesce(arriving.run_id, old.run_id) AS run_id,
    CASE WHEN arriving.metric_value IS NULL THEN 'kept' WHEN old.metric_value IS NULL THEN 'inserted'
        ELSE 'updated' END AS change
FROM metric_points AS old FULL JOIN arriving USING (job_idx, metric_id, metric_timestamp)
"""
