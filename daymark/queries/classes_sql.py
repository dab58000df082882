"""DuckDB reference SQL for the predictability classification queries."""

from daymark.queries.profiling_sql import (
    SERIES,
    changepoints,
    detectors,
    features,
    observed,
)
from daymark.queries.shared_sql import CATALOG

LAST_YEAR = "(SELECT * FROM metric_points WHERE metric_timestamp >= TIMESTAMPTZ '2025-03-18 00:00:00+00')"

_UNFILLED_FEATURES = f"""
WITH unfilled AS MATERIALIZED ({observed(LAST_YEAR)})
SELECT * FROM (SELECT * EXCLUDE (acf7, acf30, acf90, outlier_ratio, changepoint_count) FROM ({features(LAST_YEAR)}))
JOIN (SELECT * EXCLUDE (acf1) FROM ({detectors("unfilled")})) USING ({SERIES})
"""


def _classification_sql(
    features_sql: str, seasonal_condition: str, long_memory: str = "persistence > 10"
) -> str:
    return f"""
    WITH gated AS (
        SELECT * REPLACE (coalesce(data_points, 0) AS data_points),
            CASE WHEN coalesce(data_points, 0) < 60 OR has_infinite THEN 'gate' WHEN std = 0 THEN 'constant' END AS stop
        FROM (SELECT {SERIES}, bool_or(isinf(metric_value)) AS has_infinite FROM {LAST_YEAR} GROUP BY ALL)
        LEFT JOIN ({features_sql}) USING ({SERIES})),
    flagged AS (
        SELECT *, stop IS NULL AND abs(acf7) > 0.3 AS weekly, stop IS NULL AND abs(acf30) > 0.3 AS monthly,
            stop IS NULL AND abs(acf90) > 0.3 AS quarterly,
            CASE WHEN stop IS NULL THEN (zero_crossings / data_points > 0.3)::INT + (abs(skewness) > 2)::INT
                + (kurtosis > 5)::INT + (iqr > abs(mean) AND mean <> 0)::INT END AS noise_indicators
        FROM gated),
    ruled AS (
        SELECT *, CASE WHEN stop IS NOT NULL THEN stop WHEN outlier_ratio > 0.2 THEN 'outliers'
            WHEN changepoint_count > 5 THEN 'changepoints'
            WHEN ({seasonal_condition}) AND noise_indicators <= 1 AND acf1 > 0.3 THEN 'seasonal'
            WHEN acf1 > 0.5 AND stability > 0.7 THEN 'strong' WHEN acf1 > 0.2 AND stability > 0.5 THEN 'moderate'
            WHEN acf1 < 0.2 THEN 'low_autocorrelation' WHEN {seasonal_condition} THEN 'weak_seasonal' ELSE 'weak' END AS rule
        FROM flagged)
    SELECT *, CASE WHEN rule IN ('gate', 'constant', 'outliers', 'changepoints') THEN 'Not Suitable'
        WHEN rule = 'seasonal' OR (rule = 'strong' AND noise_indicators <= 1)
            OR (rule = 'moderate' AND noise_indicators <= 1 AND {long_memory}) THEN 'Predictable'
        ELSE 'Low Predictability' END AS category
    FROM ruled
    """


_ALL_SEASON_CLASSES = _classification_sql(
    features(LAST_YEAR), "weekly OR monthly OR quarterly"
)
_SHORT_SEASON_CLASSES = _classification_sql(features(LAST_YEAR), "weekly OR monthly")

# These two queries omit the free-text reason column.
PREDICTABILITY_CLASSES = f"SELECT {SERIES}, rule, category FROM ({_ALL_SEASON_CLASSES})"
WEEKLY_MONTHLY_CLASSES = f"""
SELECT {SERIES}, weekly, monthly, noise_indicators, rule, category FROM ({_SHORT_SEASON_CLASSES})
"""

CLASSIFY_UNFILLED_DETECTORS = f"""
SELECT {SERIES}, weekly, monthly, CASE WHEN stop IS NULL THEN outlier_ratio END AS outlier_ratio,
    CASE WHEN stop IS NULL THEN changepoint_count END AS changepoint_count, rule, category
FROM ({_classification_sql(_UNFILLED_FEATURES, "weekly OR monthly", long_memory="false")})
"""

CLASS_SUMMARY = f"""
SELECT category, count(*) AS series, 100 * count(*) / sum(count(*)) OVER () AS series_pct,
    count(*) FILTER (weekly) AS weekly_series, count(*) FILTER (monthly) AS monthly_series,
    count(*) FILTER (weekly OR monthly) AS seasonal_series, 100 * seasonal_series / count(*) AS seasonal_pct
FROM ({_SHORT_SEASON_CLASSES}) GROUP BY category
"""

CLASS_EXAMPLES = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY {SERIES})::INT AS position, {SERIES},
    job AS job_id, metric_name, labels,
    CASE WHEN weekly AND monthly THEN 'weekly, monthly' WHEN weekly THEN 'weekly' WHEN monthly THEN 'monthly'
        ELSE 'None' END AS seasonality, data_points
FROM ({_SHORT_SEASON_CLASSES}) LEFT JOIN ({CATALOG}) USING ({SERIES}) QUALIFY position <= 50
"""


def _concern_sql(name: str, measure: str, moderate: float, high: float) -> str:
    return f"CASE WHEN {measure} > {high} THEN '{name}:high' WHEN {measure} > {moderate} THEN '{name}:moderate' END"


EXPLAIN_CLASSIFICATION = f"""
SELECT {SERIES}, category,
    CASE WHEN acf1 > 0.5 THEN 'strong' WHEN acf1 > 0.2 THEN 'moderate' ELSE 'low' END AS acf_band,
    CASE WHEN persistence > 10 THEN 'high' WHEN persistence > 5 THEN 'moderate' WHEN persistence <= 5 THEN 'low' END
        AS persistence_band,
    CASE WHEN stability > 0.7 THEN 'high' WHEN stability > 0.5 THEN 'moderate' ELSE 'low' END AS stability_band,
    coalesce(array_to_string([concern FOR concern IN list_value(
        {_concern_sql("noise", "zero_crossings / data_points", 0.1, 0.3)},
        {_concern_sql("skew", "abs(skewness)", 1, 2)},
        {_concern_sql("tails", "kurtosis", 4, 5)},
        {_concern_sql("variability", "iqr / nullif(abs(mean), 0)", 0.5, 1)},
        {_concern_sql("outliers", "outlier_ratio", 0.1, 0.2)},
        {_concern_sql("changepoints", "changepoint_count", 2, 5)}) IF concern IS NOT NULL][:3], ','), '') AS concerns
FROM ({_ALL_SEASON_CLASSES}) WHERE category <> 'Not Suitable'
"""

ADAPTIVE_MODEL_PARAMETERS = f"""
WITH dates AS (
    SELECT {SERIES}, string_agg(DISTINCT day::VARCHAR, ',' ORDER BY day::VARCHAR) AS listed
    FROM (SELECT {SERIES}, unnest([changepoint, previous_day]) AS day FROM ({changepoints(LAST_YEAR)})) GROUP BY ALL)
SELECT {SERIES}, category, good AND weekly AS weekly, good AND monthly AS monthly, good AND quarterly AS quarterly,
    CASE WHEN good THEN coalesce(listed, '') ELSE '' END AS changepoints,
    CASE WHEN good AND stability > 0.7 AND changepoint_count <= 2 THEN 0.3
        WHEN good AND stability > 0.5 AND changepoint_count <= 3 THEN 0.15
            ELSE 0.1 END::DOUBLE AS changepoint_prior_scale,
    CASE WHEN NOT good THEN 1 WHEN acf1 > 0.5 THEN 6 ELSE 10 END::DOUBLE AS seasonality_prior_scale,
    CASE WHEN good THEN 0.95 END::DOUBLE AS interval_width
FROM (SELECT *, category = 'Predictable' AS good FROM ({_ALL_SEASON_CLASSES})) LEFT JOIN dates USING ({SERIES})
WHERE category <> 'Not Suitable'
"""
