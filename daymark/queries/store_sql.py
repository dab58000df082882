"""DuckDB reference SQL for the sample store and fact table queries."""

from daymark.queries.shared_sql import (
    CATALOG,
    NOW,
    from_ms,
    in_last_days,
    label_json,
    rounded_up_ms,
    slashed_date,
    sorted_entries,
    utc_day,
)

_SAMPLES = f"""
SELECT coalesce(metric_name, '') AS metric_name, {label_json("store_samples.labels")} AS labels, ts, value,
    store_samples.labels AS label_map, label_map['job'] AS job, label_map['biz_date'] AS biz_date_raw
FROM store_samples
"""
_IN_ACTIVE_WINDOW = f"ts BETWEEN {NOW} - INTERVAL 720 HOUR AND {NOW}"

LIST_ACTIVE_SERIES = rf"""
SELECT metric_name || '{{' || coalesce(array_to_string([
        pair.key || '="' || replace(replace(pair.value, '\', '\\'), '"', '\"') || '"'
        FOR pair IN {sorted_entries("label_map")}], ','), '') || '}}' AS selector,
    job, count(*) AS samples
FROM ({_SAMPLES}) WHERE {_IN_ACTIVE_WINDOW} GROUP BY 1, 2
"""

LATEST_SAMPLE_PER_SERIES = f"""
SELECT metric_name, labels, ts, value FROM ({_SAMPLES}) WHERE {in_last_days(30)}
QUALIFY row_number() OVER (PARTITION BY metric_name, labels ORDER BY ts DESC, value DESC) = 1
"""

SAMPLE_HOURLY_GRID = f"""
SELECT metric_name, labels, {from_ms(f"{rounded_up_ms('ts', 3_600_000)} + hours * 3600000")} AS step,
    ts AS sample_ts, value
FROM ({_SAMPLES}), range(3) AS later(hours) WHERE biz_date_raw IS NULL
QUALIFY row_number() OVER (PARTITION BY metric_name, labels, step ORDER BY ts DESC, value DESC) = 1
"""

DISCOVER_JOBS = f"""
SELECT DISTINCT job FROM ({_SAMPLES})
WHERE metric_name <> '' AND {in_last_days(30)} AND job NOT IN ('scheduler', 'metrics-store')
    AND NOT starts_with(job, 'internal_') AND NOT starts_with(job, 'system_')
"""

DAILY_SAMPLES_BY_JOB = f"""
SELECT job, {from_ms(f"{rounded_up_ms('ts', 21_600_000)} + steps * 21600000")} AS step, count(*) AS samples
FROM ({_SAMPLES}), range(4) AS later(steps) WHERE job <> 'metrics-store' GROUP BY ALL
"""

WEEKLY_SAMPLES_BY_JOB = f"""
SELECT job, count(*) AS samples FROM ({_SAMPLES}) WHERE job <> 'metrics-store' AND {in_last_days(7)} GROUP BY job
"""

LATEST_SUBMISSION_BY_BIZ_DATE = f"""
SELECT job, biz_date_raw, epoch_ms(max(ts)) AS latest_ms FROM ({_SAMPLES})
WHERE job <> 'metrics-store' AND biz_date_raw IS NOT NULL AND {in_last_days(30)} GROUP BY ALL
"""


def _audit_query(business_date: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY ts DESC, metric_name, labels, value) AS position, *
    FROM (
        SELECT metric_name, {label_json("label_map", "job", "biz_date")} AS labels, ts, value FROM ({_SAMPLES})
        WHERE job = 'ledger_close' AND {slashed_date("biz_date_raw")} = DATE '{business_date}')
    """


LOOKUP_JOB_BIZ_DATE = _audit_query("2026-03-10")

LOOKUP_RETAINED_SAMPLES = _audit_query("2026-03-03")

# The exact counts that the sketches estimate.
SERIES_CARDINALITY = f"""
SELECT CASE grouping(own_job) WHEN 0 THEN 'job' ELSE 'all' END AS scope, coalesce(own_job, '') AS job,
    count(*) AS samples, count(DISTINCT (metric_name, labels)) AS stored_series,
    count(DISTINCT (metric_name, undated)) AS logical_series
FROM (SELECT *, coalesce(job, '') AS own_job, {label_json("label_map", "biz_date")} AS undated FROM ({_SAMPLES}))
GROUP BY ROLLUP (own_job)
"""

FIND_POINTS_BY_LABEL = f"""
SELECT job_idx, metric_id, metric_timestamp, job AS job_id, metric_name, metric_value
FROM metric_points JOIN ({CATALOG}) USING (job_idx, metric_id)
WHERE label_map['env'] = 'prod' AND metric_timestamp >= TIMESTAMPTZ '2026-03-11 00:00:00+00'
"""

DELETE_SERIES_BY_BIZ_DATE = f"""
SELECT metric_name, labels,
    CASE WHEN biz_date_raw IS NULL THEN 'no_biz_date' WHEN biz_date IS NULL THEN 'unparseable'
        WHEN biz_date < DATE '2026-03-02' THEN 'deleted' ELSE 'kept' END AS outcome,
    samples_before, CASE outcome WHEN 'deleted' THEN 0 ELSE samples_before END AS samples_after
FROM (
    SELECT metric_name, labels, biz_date_raw, {slashed_date("biz_date_raw")} AS biz_date, count(*) AS samples_before
    FROM ({_SAMPLES}) WHERE job = 'ledger_close' GROUP BY 1, 2, 3 HAVING bool_or({_IN_ACTIVE_WINDOW}))
"""

DELETE_SERIES_BY_SECOND = f"""
SELECT metric_name, labels, string_agg(epoch_ms(ts)::VARCHAR, ',' ORDER BY ts) FILTER (
        ts >= TIMESTAMPTZ '2026-03-10 22:15:07+00' AND ts < TIMESTAMPTZ '2026-03-10 22:15:08+00') AS matched_ms,
    count(*) AS samples_deleted
FROM ({_SAMPLES}) WHERE job = 'ledger_close' AND metric_name <> '' GROUP BY 1, 2 HAVING matched_ms IS NOT NULL
"""

ARCHIVE_EXPIRED_DAYS = f"""
SELECT day, CASE WHEN day < DATE '2026-03-04' THEN 'archive' ELSE 'live' END AS location,
    count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT ts, {utc_day("ts")} AS day FROM store_samples) GROUP BY day
"""

# Omits the bucket column, which depends on Spark's hash function.
MONTHLY_CHUNKS = f"""
SELECT date_trunc('month', {utc_day("metric_timestamp")})::DATE AS month, job_idx, count(*) AS points,
    count(DISTINCT metric_id) AS series, min(metric_timestamp) AS first_ts, max(metric_timestamp) AS last_ts
FROM metric_points WHERE metric_timestamp >= TIMESTAMPTZ '2019-03-01 00:00:00+00' GROUP BY ALL
"""

MONTHLY_METRIC_SUMMARY = f"""
SELECT job_id AS job, metric_name, date_trunc('month', {utc_day("metric_timestamp")})::DATE AS month,
    count(DISTINCT (job_idx, metric_id)) AS series, count(*) AS points, count(finite) AS finite_points,
    min(finite) AS min_value, avg(finite) AS mean_value, max(finite) AS max_value
FROM (SELECT *, CASE WHEN isfinite(metric_value) THEN metric_value END AS finite FROM metric_points)
JOIN metric_catalog USING (job_idx, metric_id)
WHERE month >= DATE '2019-03-01' GROUP BY ALL
"""
