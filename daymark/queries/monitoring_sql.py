"""What the reports on producers and job runs return, in DuckDB SQL."""

from daymark.queries.shared_sql import (
    NOW,
    json_number,
    label_json,
    rounded_up_ms,
    slashed_date,
    utc_day,
    valid_json,
)

DATED_SAMPLES = f"""
SELECT labels['job'] AS job, labels['biz_date'] AS biz_date_raw, ts, {rounded_up_ms("ts", 60_000)} AS minute_ms
FROM store_samples WHERE job IS NOT NULL AND biz_date_raw IS NOT NULL
"""

_REPORT_WINDOW_SAMPLES = f"""
SELECT * FROM ({DATED_SAMPLES})
WHERE minute_ms BETWEEN epoch_ms(TIMESTAMP '2026-03-05 00:00:00') AND epoch_ms(TIMESTAMP '2026-03-18 23:59:00')
"""

_DAY_FIRST = slashed_date("biz_date_raw")
_MONTH_FIRST = slashed_date("biz_date_raw", "%m/%d/%Y")
_DATE_FORMAT_COLUMNS = f"""
CASE WHEN {_DAY_FIRST} IS NOT NULL AND {_MONTH_FIRST} IS NOT NULL THEN 'ddmm_ambiguous'
    WHEN {_DAY_FIRST} IS NOT NULL THEN 'ddmm' WHEN {_MONTH_FIRST} IS NOT NULL THEN 'mmdd'
    ELSE 'invalid' END AS date_format,
coalesce({_DAY_FIRST}, {_MONTH_FIRST}) AS biz_date
"""

_EXPECTED_COUNTS = f"""
SELECT labels['job'] AS job, first(value ORDER BY ts DESC, value DESC) AS announced
FROM store_samples WHERE metric_name = 'expected_number_of_metrics_count' AND ts <= {NOW} GROUP BY ALL
"""


def sessionize_by_minute(samples: str) -> str:
    """The longest runs of consecutive minutes with samples, per job and date label."""
    return f"""
    SELECT job, biz_date_raw, min(minute_ms) AS first_ms, max(minute_ms) AS last_ms, count(*) AS samples
    FROM (
        SELECT *, minute_ms // 60000 - dense_rank() OVER (PARTITION BY job, biz_date_raw ORDER BY minute_ms) AS run
        FROM ({samples}))
    GROUP BY job, biz_date_raw, run
    """


_ATTEMPTS = f"""
SELECT job, biz_date_raw, row_number() OVER (PARTITION BY job, biz_date_raw ORDER BY first_ms)::INT AS attempt,
    samples AS actual_count, coalesce(announced, 0) AS expected_count, {_DATE_FORMAT_COLUMNS}
FROM ({sessionize_by_minute(_REPORT_WINDOW_SAMPLES)}) LEFT JOIN ({_EXPECTED_COUNTS}) USING (job)
"""

COMPLETENESS_REPORT = f"""
SELECT *, (SELECT max(log.biz_date) FROM extraction_log AS log WHERE job_id = job) AS latest_exported
FROM ({_ATTEMPTS})
"""

WRONG_FORMAT_DATES = f"""
WITH attempts AS ({_ATTEMPTS})
SELECT job, biz_date_raw, attempt, biz_date, actual_count, expected_count, EXISTS (
    SELECT 1 FROM attempts AS good
    WHERE good.job = wrong.job AND good.biz_date = wrong.biz_date AND starts_with(good.date_format, 'ddmm')
) AS also_sent_correctly
FROM attempts AS wrong WHERE date_format = 'mmdd'
"""

COMPLETENESS_SUMMARY = f"""
WITH wrong AS ({WRONG_FORMAT_DATES})
SELECT count(DISTINCT job) FILTER (starts_with(date_format, 'ddmm')) AS reports_generated, count(*) AS rows_total,
    count(*) FILTER (starts_with(date_format, 'ddmm')) AS rows_expected_format,
    count(*) FILTER (date_format = 'mmdd') AS rows_wrong_format,
    count(*) FILTER (date_format = 'ddmm_ambiguous') AS rows_ambiguous,
    count(*) FILTER (date_format = 'invalid') AS rows_invalid,
    (SELECT count(DISTINCT biz_date) FROM wrong) AS wrong_dates,
    (SELECT count(DISTINCT biz_date) FROM wrong WHERE also_sent_correctly) AS wrong_dates_also_correct
FROM ({_ATTEMPTS})
"""

BIZ_DATE_FORMAT_AUDIT = f"""
SELECT job, biz_date_raw, {_DATE_FORMAT_COLUMNS}, count(*) AS samples FROM ({DATED_SAMPLES}) GROUP BY job, biz_date_raw
"""

EXPECTED_VS_ACTUAL = f"""
SELECT job, {_DAY_FIRST} AS biz_date, coalesce(any_value(announced), 0) AS expected_count, count(*) AS actual_count
FROM ({_REPORT_WINDOW_SAMPLES}) LEFT JOIN ({_EXPECTED_COUNTS}) USING (job) WHERE biz_date IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_SHORTFALL_ROLLUP = f"""
WITH sent AS (
    SELECT labels['job'] AS job, {slashed_date("labels['biz_date']")} AS biz_date,
        (coalesce(metric_name, ''), {label_json("labels", "biz_date")}) AS identity
    FROM store_samples
    WHERE labels['biz_date'] IS NOT NULL AND metric_name IS DISTINCT FROM 'converter_day_wm'
        AND ts > TIMESTAMPTZ '2026-03-04 23:59:00+00' AND ts <= TIMESTAMPTZ '2026-03-18 23:59:00+00'),
due AS (
    SELECT job, biz_date, greatest(0, announced - (
        SELECT count(DISTINCT identity) FROM sent WHERE (sent.job, sent.biz_date) = (jobs.job, days.biz_date))) AS gap
    FROM ({_EXPECTED_COUNTS}) AS jobs, (SELECT DATE '2026-03-05' + n::INT AS biz_date FROM range(13) AS t(n)) AS days
    WHERE job IS NOT NULL AND isfinite(announced) AND announced > 0 AND isodow(biz_date) <= 5)
SELECT ['date', 'job', NULL, 'total'][grouping(job, biz_date) + 1] AS level, job, biz_date, count(identity) AS samples,
    count(DISTINCT identity) AS series, count(gap) AS due_days, count(*) FILTER (gap > 0) AS short_days,
    coalesce(sum(gap), 0) AS shortfall
FROM (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM due) GROUP BY ROLLUP (job, biz_date)
"""

LATEST_EXTRACTED_DAY = "SELECT job_id AS job, max(biz_date) AS latest_exported FROM extraction_log GROUP BY job_id"

RECENT_RUNS = """
SELECT run_kind AS kind, row_number() OVER (PARTITION BY run_kind ORDER BY run_timestamp DESC, run_id DESC)::INT
        AS position,
    job_id, selection_value AS subject, run_timestamp AS run_time, series_count AS items,
    duration_seconds::DECIMAL(11, 3) AS seconds
FROM selector_runs QUALIFY position <= 10
UNION ALL
SELECT 'day_extraction', row_number() OVER (ORDER BY execution_timestamp DESC, job_id, biz_date)::INT AS position,
    job_id, biz_date::VARCHAR, execution_timestamp, records_processed, execution_time_seconds::DECIMAL(11, 3)
FROM extraction_log QUALIFY position <= 10
"""

FAILED_EXTRACTIONS = """
SELECT job_id, biz_date, execution_timestamp, error_message,
    row_number() OVER (PARTITION BY job_id ORDER BY execution_timestamp DESC, biz_date DESC)::INT AS position
FROM extraction_log WHERE error_message IS NOT NULL
"""

COMPARE_RUN_PARAMETERS = f"""
SELECT selection_value,
    row_number() OVER (PARTITION BY selection_value ORDER BY run_timestamp DESC, run_id DESC)::INT AS position,
    run_id, run_timestamp,
    {json_number(valid_json("model_config"), "'$.changepoint_prior_scale'")} AS changepoint_prior_scale,
    {json_number(valid_json("model_config"), "'$.seasonality_prior_scale'")} AS seasonality_prior_scale,
    success_count, failed_count
FROM selector_runs WHERE run_kind = 'forecast' QUALIFY position <= 5
"""


def _coalesce_numeric_fields(*fields: str) -> str:
    numbers = [json_number("result", f"'$.{field}'") for field in fields]
    return f"trunc(coalesce({', '.join(numbers)}))::BIGINT"


_COUNTERS = f"""
SELECT *,
    CASE job_type WHEN 'collector' THEN {_coalesce_numeric_fields("total_number_published_metrics", "data_collected")}
        WHEN 'extractor' THEN {_coalesce_numeric_fields("metrics_saved_count")}
        WHEN 'converter' THEN {_coalesce_numeric_fields("metrics_converted")}
        WHEN 'series_extract' THEN {_coalesce_numeric_fields("metrics_saved_count")}
        WHEN 'forecast' THEN {_coalesce_numeric_fields("series_processed")}
        WHEN 'notebooks' THEN {_coalesce_numeric_fields("timeseries_processed", "notebooks_executed")}
        WHEN 'report' THEN {_coalesce_numeric_fields("reports_generated")}
        ELSE {_coalesce_numeric_fields("number_of_processed_metrics", "processed_count")} END AS processed,
    CASE WHEN job_type IN ('collector', 'converter') THEN {_coalesce_numeric_fields("failed_count")}
        WHEN job_type = 'extractor' THEN NULL
        WHEN job_type IN ('series_extract', 'forecast') THEN {_coalesce_numeric_fields("failed_series")}
        WHEN job_type = 'notebooks' THEN {_coalesce_numeric_fields("timeseries_failed", "notebooks_failed")}
        WHEN job_type = 'report' THEN {_coalesce_numeric_fields("notebooks_failed")}
        ELSE {_coalesce_numeric_fields("number_of_failed_metrics", "failed_count")} END AS failed
FROM (SELECT *, {valid_json("result_json")} AS result FROM job_executions)
"""

PUBLISH_JOB_TELEMETRY = f"""
SELECT * FROM (
    SELECT execution_id, unnest(['start_time', 'end_time', 'run_time', 'processed', 'failed']) AS metric, job_id,
        unnest([start_ms, end_ms, end_ms - start_ms, processed, failed]) AS value
    FROM (
        SELECT *, floor(epoch_us(started_at) / 1000)::BIGINT AS start_ms,
            floor(epoch_us(ended_at) / 1000)::BIGINT AS end_ms
        FROM ({_COUNTERS})))
WHERE value IS NOT NULL
"""

EXECUTION_STATUS = f"""
SELECT execution_id, job_type, good AS processed, bad AS failed,
    CASE WHEN exit_code IS DISTINCT FROM 0 THEN 'failure' WHEN bad > 0 AND good = 0 THEN 'error'
        WHEN bad > 0 THEN 'partial_success' ELSE 'success' END AS status,
    100 * good::DOUBLE / greatest(good + bad, 1) AS success_rate
FROM (SELECT *, coalesce(processed, 0) AS good, coalesce(failed, 0) AS bad FROM ({_COUNTERS}))
"""


def _weekdays(day: str, first: int, last: int) -> str:
    return f"[{day} + i::INT FOR i IN generate_series({first}, {last}) IF isodow({day} + i::INT) <= 5]"


BUSINESS_CALENDAR = f"""
WITH started AS (
    SELECT execution_id, {utc_day("started_at")} AS day, hour(make_timestamp(epoch_us(started_at))) AS start_hour,
        {json_number(valid_json("config_json"), "'$.cutoff_hour'")} AS setting
    FROM job_executions),
dated AS (
    SELECT execution_id,
        CASE WHEN isodow(day) <= 5 AND start_hour >= CASE WHEN setting = floor(setting) THEN setting ELSE 6 END
            THEN day ELSE ({_weekdays("day", -3, -1)})[-1] END AS business_date
    FROM started)
SELECT *, ({_weekdays("business_date", -3, -1)})[-1] AS lagged_date,
    ({_weekdays("business_date", 1, 40)})[20] AS horizon_end,
    len({_weekdays("business_date", -30, 0)})::INT AS lookback_weekdays
FROM dated
"""

_SECRET_KEY_PATTERN = "password|passwd|pwd|token|key|secret|auth|cred|session|bearer|jwt|client_id|salt|hash|checksum"

MASK_CONFIG_SECRETS = f"""
WITH RECURSIVE nodes(execution_id, steps, nearest_key, node) AS (
    SELECT execution_id, []::VARCHAR[], '', {valid_json("config_json")} FROM job_executions
    UNION ALL
    SELECT execution_id, list_append(steps, step), CASE WHEN is_object THEN step ELSE nearest_key END, child
    FROM (
        SELECT *, json_type(node) = 'OBJECT' AS is_object,
            unnest(CASE json_type(node) WHEN 'OBJECT' THEN json_keys(node)
                ELSE range(json_array_length(node)::BIGINT)::VARCHAR[] END) AS step,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))),
leaves AS (
    SELECT execution_id, array_to_string(steps, '.') AS path,
        regexp_matches(lower(nearest_key), '{_SECRET_KEY_PATTERN}') AS masked,
        coalesce(json_type(node), 'NULL') AS kind, coalesce(json_extract_string(node, '$'), 'null') AS text
    FROM nodes WHERE len(steps) > 0 AND kind NOT IN ('OBJECT', 'ARRAY'))
SELECT execution_id, path, masked,
    CASE WHEN NOT masked THEN text WHEN kind = 'NULL' THEN '<NoneType>' WHEN kind = 'BOOLEAN' THEN '<bool>'
        WHEN kind = 'DOUBLE' THEN '<float>' WHEN kind <> 'VARCHAR' THEN '<int>' WHEN text = '' THEN '<str>'
        WHEN length(text) <= 4 THEN repeat('*', length(text))
        ELSE text[:2] || repeat('*', length(text) - 4) || text[-2:] END AS value
FROM leaves
"""

# DuckDB has no limit on depth or keys, so this holds for tables without such documents.
MALFORMED_DOCUMENTS = f"""
SELECT source, id, 'malformed' AS reason, length(text)::INT AS characters
FROM (
    SELECT 'range_responses.body' AS source, response_id AS id, body AS text FROM range_responses
    UNION ALL SELECT 'source_responses.body', response_id, body FROM source_responses
    UNION ALL SELECT 'job_executions.result_json', execution_id, result_json FROM job_executions
    UNION ALL SELECT 'job_executions.config_json', execution_id, config_json FROM job_executions
    UNION ALL SELECT 'selector_runs.model_config', run_id, model_config FROM selector_runs
    UNION ALL SELECT 'forecast_configs.model_params', config_id, model_params FROM forecast_configs)
WHERE text IS NOT NULL AND ({valid_json("text")}) IS NULL
"""
