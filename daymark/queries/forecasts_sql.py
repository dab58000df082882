"""DuckDB reference SQL for the forecast queries, excluding model output."""

from daymark.queries.profiling_sql import SERIES, observed
from daymark.queries.shared_sql import (
    CATALOG,
    from_ms,
    labels_match,
    midnight_ms,
    utc_day,
    with_matchers,
)


def _weekdays_sql(start_date: str, end_date: str) -> str:
    return f"[({start_date}) + n::INT FOR n IN range(({end_date}) - ({start_date}) + 1) IF isodow(({start_date}) + n::INT) <= 5]"


MATCH_CONFIG_SELECTORS = f"""
SELECT config_id, {SERIES}, enabled
FROM ({with_matchers("forecast_configs")}),
    (SELECT {SERIES}, map_concat(label_map, MAP {{'job': job, '__name__': metric_name}}) AS full_labels
        FROM ({CATALOG}))
WHERE {labels_match("full_labels")}
"""

OVERRIDDEN_SERIES = f"""
WITH matches AS ({MATCH_CONFIG_SELECTORS}),
contested AS (
    SELECT config_id, max(config_id) FILTER (enabled) OVER (PARTITION BY {SERIES}) > config_id AS lost FROM matches)
SELECT config_id, enabled, count(contested.config_id) AS series, count(*) FILTER (lost) AS overridden_series
FROM forecast_configs LEFT JOIN contested USING (config_id) GROUP BY ALL
"""

RESOLVE_FORECAST_CONFIGS = f"""
WITH matches AS ({MATCH_CONFIG_SELECTORS}),
settings AS (
    SELECT config_id, job_id, coalesce(history_days, 365) AS history_days,
        coalesce(history_offset_days, 0) AS history_offset_days, coalesce(history_step_hours, 24) AS history_step_hours,
        coalesce(forecast_horizon_days, 20) AS forecast_horizon_days,
        coalesce(min_history_points, 30) AS min_history_points, coalesce(cutoff_hour, 6) AS cutoff_hour
    FROM forecast_configs WHERE enabled),
windows AS (
    SELECT *, DATE '2026-03-18' - history_offset_days - history_days AS history_start,
        DATE '2026-03-18' - history_offset_days AS history_end
    FROM settings)
SELECT *, (SELECT count(*) FROM matches WHERE matches.config_id = windows.config_id) AS series,
    (SELECT count(*) FROM matches JOIN metric_points USING ({SERIES})
     WHERE matches.config_id = windows.config_id
        AND {utc_day("metric_timestamp")} BETWEEN history_start AND history_end) AS points
FROM windows
"""

GRID_STEPS = f"""
WITH settings AS (
    SELECT *, history_step_hours * 3600000::BIGINT AS step_ms, {midnight_ms("history_start")} AS origin_ms
    FROM ({RESOLVE_FORECAST_CONFIGS}) WHERE history_step_hours >= 1),
grid AS (
    SELECT *, {utc_day("step")} AS day FROM (
        SELECT *, {from_ms("at_ms")} AS step, {from_ms("at_ms - step_ms")} AS step_before FROM (
            SELECT *, unnest(range(origin_ms, {midnight_ms("history_end + 2 * forecast_horizon_days + 4")}, step_ms))
                AS at_ms
            FROM settings))
    WHERE isodow(day) <= 5),
observed AS (
    SELECT config_id, {SERIES}, step, day, min_history_points, arg_max(metric_value, metric_timestamp) AS value
    FROM ({MATCH_CONFIG_SELECTORS}) JOIN metric_points USING ({SERIES}) JOIN grid USING (config_id)
    WHERE day <= history_end AND metric_timestamp > step_before AND metric_timestamp <= step AND NOT isnan(metric_value)
    GROUP BY ALL),
admitted AS (
    SELECT config_id, {SERIES}, count(*) AS observed_steps, arg_max(value, step) AS last_value, max(day) AS last_day
    FROM observed GROUP BY ALL HAVING bool_and(isfinite(value)) AND count(*) >= max(min_history_points))
SELECT config_id, {SERIES}, step, history_step_hours, observed_steps, last_value
FROM admitted JOIN grid USING (config_id)
WHERE len({_weekdays_sql("last_day + 1", "day")}) BETWEEN 1 AND forecast_horizon_days
"""

CHECKED_DAYS = f"""
WITH in_windows AS (
    SELECT *, {utc_day("metric_timestamp")} AS day, CASE WHEN isfinite(metric_value) THEN day END AS valued_day
    FROM ({RESOLVE_FORECAST_CONFIGS}) JOIN ({MATCH_CONFIG_SELECTORS}) USING (config_id)
    JOIN metric_points USING ({SERIES})
    WHERE day BETWEEN history_start - 28 AND history_end - 28),
frames AS (
    SELECT config_id, {SERIES}, forecast_horizon_days AS horizon, min_history_points,
        min(valued_day) AS first_day, max(valued_day) AS last_day,
        arg_max(metric_value, metric_timestamp) FILTER (isodow(valued_day) <= 5) AS baseline
    FROM in_windows GROUP BY ALL HAVING NOT bool_or(isinf(metric_value)) AND baseline IS NOT NULL),
ahead AS (
    SELECT config_id, {SERIES}, unnest(days) AS day, generate_subscripts(days, 1)::INT AS days_ahead, baseline
    FROM (SELECT *, {_weekdays_sql("last_day + 1", "last_day + 2 * horizon + 2")}[:horizon] AS days FROM frames)
    WHERE len({_weekdays_sql("first_day", "last_day")}) >= min_history_points)
SELECT ahead.*, value AS actual FROM ahead LEFT JOIN ({observed()}) USING ({SERIES}, day) WHERE day <= DATE '2026-03-18'
"""

WALK_FORWARD_FOLDS = f"""
SELECT {SERIES}, fold::INT AS fold, (60 + fold * (n - 74) // 4)::INT AS train_days, train_start,
    train_start + train_days - 1 AS train_end, train_start + train_days AS test_start,
    train_start + train_days + 13 AS test_end
FROM (SELECT {SERIES}, min(day) AS train_start, max(day) - min(day) + 1 AS n FROM ({observed()}) GROUP BY ALL),
    range(5) AS folds(fold)
WHERE n >= 130
"""
