"""DuckDB reference SQL for each streaming job's output after it has processed its entire input table."""

from daymark.queries.incremental_sql import (
    CONVERTIBLE_SAMPLES,
    POINT_EXISTS,
    DEDUPLICATED_POINTS,
)
from daymark.queries.ingest_sql import VALIDATED_REQUESTS, INGEST_WRITE_REQUESTS
from daymark.queries.monitoring_sql import DATED_SAMPLES, sessionize_by_minute
from daymark.queries.shared_sql import from_ms, rounded_up_ms, utc_day

_VALUE_KEY = "job, metric_name, labels, biz_date"
_SUBMISSION_ORDER = "ORDER BY timestamp_ms, request_id, series_pos, sample_pos"

STREAM_INGEST_WRITE_REQUESTS = f"""
SELECT * FROM ({INGEST_WRITE_REQUESTS})
JOIN (SELECT {_VALUE_KEY}, count(*) AS accepted_samples FROM ({VALIDATED_REQUESTS}) WHERE reason IS NULL GROUP BY ALL)
    USING ({_VALUE_KEY})
"""

STREAM_LATEST_VALUES = f"""
SELECT {_VALUE_KEY}, first(value {_SUBMISSION_ORDER}) AS original_value,
    last(value {_SUBMISSION_ORDER}) AS current_value,
    {from_ms("min(timestamp_ms)")} AS first_submitted, {from_ms("max(timestamp_ms)")} AS last_submitted,
    original_value <> current_value AS revised
FROM ({VALIDATED_REQUESTS}) WHERE reason IS NULL GROUP BY {_VALUE_KEY}
"""

STREAM_LATE_DATA_AUDIT = f"""
SELECT job, {utc_day("received_at")} AS received_day, count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'out of allowed window' AND delay_ms < 0) AS dated_ahead,
    count(*) FILTER (reason = 'out of allowed window' AND delay_ms >= 0) AS too_late,
    count(*) FILTER (reason <> 'out of allowed window') AS malformed,
    max(delay_ms) FILTER (reason IS NULL)::BIGINT AS max_delay_ms
FROM ({VALIDATED_REQUESTS}) GROUP BY ALL
"""

STREAM_UPSERT_POINTS = (
    f"SELECT *, {POINT_EXISTS} AS replaced FROM ({DEDUPLICATED_POINTS}) AS written"
)

STREAM_CONVERT_BUSINESS_DATES = f"""
WITH lines AS (
    SELECT * FROM ({CONVERTIBLE_SAMPLES})
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY source_ms DESC, value DESC) = 1),
advancing AS (
    SELECT * FROM lines
    QUALIFY coalesce(source_ms > max(source_ms) OVER (PARTITION BY job, metric_name, labels, biz_date_raw
        ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT line_id, job || '_converted' AS job, metric_name, labels, value, source_ms,
    {from_ms("(opens + least(n - 1, 86399)) * 1000")} AS ts
FROM (SELECT *, row_number() OVER (PARTITION BY job, biz_date ORDER BY line_id) AS n FROM advancing)
"""

STREAM_STEP_COUNTS = f"""
SELECT job, biz_date_raw, {from_ms(rounded_up_ms("ts", 300_000))} AS step, count(*) AS samples, max(ts) AS latest_ts
FROM ({DATED_SAMPLES}) GROUP BY ALL
"""

STREAM_ATTEMPT_SESSIONS = f"""
SELECT job, biz_date_raw, {from_ms("first_ms")} AS first_minute, {from_ms("last_ms")} AS last_minute, samples
FROM ({sessionize_by_minute(DATED_SAMPLES)})
"""

STREAM_CLOSED_ATTEMPTS = f"""
WITH timed AS (
    SELECT job, biz_date_raw, epoch_us(received_at) - timestamp_ms::HUGEINT * 1000 AS delay,
        CASE WHEN delay < 0 THEN 'ahead' WHEN delay > 3600000000 THEN 'late' END AS refusal,
        CASE WHEN refusal IS NULL THEN ceil(timestamp_ms / 60000.0)::BIGINT * 60000 END AS minute_ms
    FROM ({VALIDATED_REQUESTS}) WHERE job <> '' AND biz_date_raw <> '')
SELECT job, biz_date_raw, 'closed' AS outcome, {from_ms("first_ms")} AS first_minute,
    {from_ms("last_ms")} AS last_minute, samples
FROM ({sessionize_by_minute("SELECT * FROM timed WHERE refusal IS NULL")})
WHERE last_ms + 62 * 60000 <= (SELECT max(minute_ms) FROM timed)
UNION ALL
SELECT job, biz_date_raw, refusal, NULL, NULL, count(*) FROM timed WHERE refusal IS NOT NULL GROUP BY ALL
"""
