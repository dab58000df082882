"""DuckDB reference SQL for the time series preprocessing and profiling queries."""

from daymark.queries.shared_sql import utc_day

SERIES = "job_idx, metric_id"
_ORDERED = f"PARTITION BY {SERIES} ORDER BY day"


def observed(points: str = "metric_points") -> str:
    """Build SQL that selects the latest finite value per series and day."""
    return f"""
    SELECT {SERIES}, {utc_day("metric_timestamp")} AS day, arg_max(metric_value, metric_timestamp) AS value
    FROM {points} WHERE isfinite(metric_value) GROUP BY ALL
    """


def _date_spine(points: str = "metric_points") -> str:
    return f"""
    WITH days AS ({observed(points)})
    SELECT * FROM (
        SELECT {SERIES}, first_day + unnest(range(span + 1))::INT AS day
        FROM (SELECT {SERIES}, min(day) AS first_day, max(day) - min(day) AS span FROM days GROUP BY ALL))
    LEFT JOIN days USING ({SERIES}, day)
    """


def filled(points: str = "metric_points") -> str:
    """Build SQL that resamples each series to daily frequency and forward-fills missing values."""
    return f"""
    SELECT {SERIES}, day, calendar.value IS NOT NULL AS observed,
        last_value(calendar.value IGNORE NULLS) OVER ({_ORDERED}) AS value
    FROM ({_date_spine(points)}) AS calendar
    """


def _with_min_offset(relation: str) -> str:
    return f"SELECT *, value - min(value) OVER (PARTITION BY {SERIES}) AS height FROM {relation}"


def _with_neighbours(spine_sql: str) -> str:
    following_window = f"{_ORDERED} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    return f"""
    SELECT *, value IS NOT NULL AS observed, last_value(known IGNORE NULLS) OVER ({_ORDERED}) AS earlier,
        first_value(known IGNORE NULLS) OVER ({following_window}) AS later,
        earlier['y'] + (later['y'] - earlier['y']) * (x - earlier['x']) / nullif(later['x'] - earlier['x'], 0)
            AS on_line
    FROM (
        SELECT *, row_number() OVER ({_ORDERED}) AS x,
            CASE WHEN value IS NOT NULL THEN {{'x': x, 'y': value}} END AS known
        FROM ({spine_sql}))
    """


DAILY_VALUES = f"""
SELECT {SERIES}, {utc_day("metric_timestamp")} AS day, count(*) AS points, max(metric_timestamp) AS last_ts,
    arg_max(metric_value, metric_timestamp) FILTER (isfinite(metric_value)) AS value
FROM metric_points GROUP BY ALL
"""

BUSINESS_DAY_TRAINING_FRAME = f"""
SELECT {SERIES}, day, observed, coalesce(on_line, earlier.y, later.y) AS y
FROM ({_with_neighbours(f"SELECT * FROM ({_date_spine()}) WHERE isodow(day) <= 5")}) WHERE y IS NOT NULL
"""

REGULARIZE_DAILY = f"""
SELECT {SERIES}, day, observed, earlier.y AS forward_fill, later.y AS backward_fill,
    coalesce(value, on_line) AS linear_fill, coalesce(value, avg(value) OVER (PARTITION BY {SERIES})) AS mean_fill
FROM ({_with_neighbours(_date_spine())})
"""

SERIES_ADMISSION = f"""
SELECT {SERIES}, count(metric_value) AS points, count(*) FILTER (isnan(metric_value)) AS nan_points,
    count(*) FILTER (isinf(metric_value)) AS infinite_points,
    count(DISTINCT {utc_day("metric_timestamp")}) FILTER (isfinite(metric_value)) AS valid_days,
    CASE WHEN points = 0 THEN 'no_data' WHEN nan_points = points THEN 'all_nan' WHEN infinite_points > 0 THEN 'infinite'
        WHEN valid_days < 60 THEN 'too_short' ELSE 'admitted' END AS verdict
FROM metric_catalog LEFT JOIN metric_points USING ({SERIES}) GROUP BY {SERIES}
"""

SERIES_ZSCORES = f"""
SELECT * EXCLUDE (height), CASE WHEN max(height) OVER series = 0 THEN 0
    ELSE (height - avg(height) OVER series) / stddev_samp(height) OVER series END AS z
FROM ({_with_min_offset(f"({observed()})")}) WINDOW series AS (PARTITION BY {SERIES})
"""

SERIES_BASIC_STATS = f"""
SELECT *, CASE WHEN mean = 0 THEN 'inf'::DOUBLE WHEN std > 0 THEN std / abs(mean) END AS cv,
    CASE WHEN mean > 0 AND std > 0 THEN 1 / (1 + std / mean) ELSE 0 END AS variance_stability
FROM (
    SELECT {SERIES}, count(*) AS n, avg(value) AS mean, stddev_pop(height) AS std,
        var_pop(height) AS variance, min(value) AS min_value, max(value) AS max_value,
        max(value) - min(value) AS value_range
    FROM ({_with_min_offset(f"({observed()})")}) GROUP BY ALL)
"""


def _shapes(relation: str) -> str:
    return f"""
    SELECT {SERIES}, avg(z ^ 3) / avg(z ^ 2) ^ 1.5 AS skewness, avg(z ^ 4) / avg(z ^ 2) ^ 2 - 3 AS kurtosis,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, avg(abs(z)) AS mad,
        1 / (1 + avg(abs(z)) / CASE WHEN avg(value) = 0 THEN stddev_pop(value) ELSE abs(avg(value)) END) AS stability,
        regr_slope(height, day - DATE '2026-01-01') AS slope, abs(slope) AS trend_strength
    FROM (SELECT *, height - avg(height) OVER (PARTITION BY {SERIES}) AS z FROM ({_with_min_offset(relation)}))
    GROUP BY {SERIES} HAVING count(*) >= 10 AND min(value) < max(value)
    """


def _entropies(relation: str) -> str:
    return f"""
    SELECT {SERIES}, total::BIGINT AS n, count(*) AS distinct_values,
        sum(times / total * log2(total / times)) AS entropy_bits,
        CASE WHEN count(*) = 1 THEN 0 ELSE entropy_bits / log2(total) END AS normalized_entropy
    FROM (
        SELECT {SERIES}, count(*) AS times, sum(count(*)) OVER (PARTITION BY {SERIES}) AS total
        FROM {relation} GROUP BY {SERIES}, value)
    GROUP BY {SERIES}, total
    """


def _autocorrelations(relation: str) -> str:
    return f"""
    WITH placed AS (SELECT {SERIES}, height AS value, row_number() OVER ({_ORDERED}) AS x FROM ({_with_min_offset(relation)}))
    SELECT {SERIES}, lag_days, count(later) AS pairs,
        CASE WHEN min(later) < max(later) AND count(DISTINCT value) FILTER (later IS NOT NULL) > 1
            THEN corr(value, later) ELSE 0 END AS acf,
        lag_days > 1 AND abs(acf) > 0.3 AS seasonal
    FROM (SELECT *, x + lag_days AS partner FROM placed, unnest([1, 7, 30, 90, 365]) AS lags(lag_days))
    LEFT JOIN (SELECT {SERIES}, x AS partner, value AS later FROM placed) USING ({SERIES}, partner)
    GROUP BY {SERIES}, lag_days
    """


def _persistences(relation: str) -> str:
    return f"""
    SELECT {SERIES}, len(z) AS n, list_min([
        k FOR k IN range(1, len(z) // 3 + 1)
        IF list_dot_product(z[:len(z) - k], z[k + 1:]) / list_dot_product(z, z) < exp(-1)])::INT AS persistence
    FROM (
        SELECT {SERIES}, list(centred ORDER BY day) AS z
        FROM (SELECT *, value - avg(value) OVER (PARTITION BY {SERIES}) AS centred FROM {relation})
        GROUP BY {SERIES} HAVING count(*) >= 10 AND min(value) < max(value))
    """


def _turning_points(relation: str) -> str:
    return f"""
    SELECT {SERIES}, len([i FOR i IN range(1, len(y)) IF sign(y[i]) <> sign(y[i + 1])]) AS zero_crossings,
        len([i FOR i IN range(2, len(y)) IF y[i] > greatest(y[i - 1], y[i + 1])]) AS local_maxima,
        len([i FOR i IN range(2, len(y)) IF y[i] < least(y[i - 1], y[i + 1])]) AS local_minima,
        len([i FOR i IN range(11, len(y) - 9) IF y[i] > list_max(y[i - 10:i - 1] || y[i + 1:i + 10])]) AS peaks
    FROM (SELECT {SERIES}, list(value ORDER BY day) AS y FROM {relation} GROUP BY {SERIES})
    """


def _with_iqr_fences(relation: str) -> str:
    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        greatest(lower_fence - value, value - upper_fence) > 1e-9 * (q3 - q1) AS beyond
    FROM {relation} JOIN (
        SELECT {SERIES}, count(*) AS n, list(value ORDER BY value) AS y,
            y[1 + (n - 1) // 4] + (y[1 + (n + 2) // 4] - y[1 + (n - 1) // 4]) * ((n - 1) % 4 / 4) AS q1,
            y[n - (n - 1) // 4] - (y[n - (n - 1) // 4] - y[n - (n + 2) // 4]) * ((n - 1) % 4 / 4) AS q3
        FROM {relation} GROUP BY {SERIES}) USING ({SERIES})
    """


def _rolling_variance(relation: str) -> str:
    return f"""
    SELECT * EXCLUDE (nearby), CASE WHEN len(nearby) < width THEN NULL WHEN list_min(nearby) = list_max(nearby) THEN 0
        ELSE list_var_samp([near - value FOR near IN nearby]) END AS variance
    FROM (
        SELECT *, list(value) OVER ({_ORDERED}
            ROWS BETWEEN width // 2 PRECEDING AND (width - 1) // 2 FOLLOWING) AS nearby
        FROM (SELECT *, least(20, count(*) OVER (PARTITION BY {SERIES}) // 4)::INT AS width FROM {relation})
        WHERE width >= 5)
    """


def _region_starts(relation: str) -> str:
    return f"""
    SELECT {SERIES}, day AS region_start, width
    FROM (
        SELECT *, avg(variance) OVER series AS level, stddev_samp(variance) OVER series AS spread,
            CASE WHEN spread > 1e-9 * level THEN level + 2 * spread ELSE 2 * level END AS threshold,
            coalesce(variance > threshold, false) AS high
        FROM ({_rolling_variance(relation)}) WINDOW series AS (PARTITION BY {SERIES}))
    QUALIFY high AND NOT lag(high) OVER ({_ORDERED})
    """


def changepoints(points: str = "metric_points") -> str:
    """Build SQL that finds each high-variance region and the day of its largest absolute change."""
    return f"""
    WITH days AS MATERIALIZED ({filled(points)}),
    steps AS (
        SELECT *, abs(value - lag(value) OVER ({_ORDERED})) AS step, CASE WHEN observed THEN
            lag(CASE WHEN observed THEN day END IGNORE NULLS) OVER ({_ORDERED}) END AS previous_day
        FROM days)
    SELECT {SERIES}, region_start, day AS changepoint, previous_day
    FROM ({_region_starts("days")}) JOIN steps USING ({SERIES}) WHERE day BETWEEN region_start AND region_start + width
    QUALIFY row_number() OVER (
        PARTITION BY {SERIES}, region_start ORDER BY CASE WHEN day > region_start THEN step ELSE 0 END DESC, day) = 1
    """


def detectors(relation: str) -> str:
    """Build SQL that computes each series' autocorrelations, outlier ratio and changepoint count."""
    acf_columns = ", ".join(
        f"max(acf) FILTER (lag_days = {lag}) AS acf{lag}" for lag in (1, 7, 30, 90)
    )
    return f"""
    SELECT * REPLACE (coalesce(changepoint_count, 0)::INT AS changepoint_count)
    FROM (SELECT {SERIES}, {acf_columns} FROM ({_autocorrelations(relation)}) GROUP BY ALL)
    JOIN (SELECT {SERIES}, count(*) FILTER (beyond) / count(*) AS outlier_ratio FROM ({_with_iqr_fences(relation)}) GROUP BY ALL)
        USING ({SERIES})
    LEFT JOIN (SELECT {SERIES}, count(*) AS changepoint_count FROM ({_region_starts(relation)}) GROUP BY ALL)
        USING ({SERIES})
    """


def features(points: str = "metric_points") -> str:
    """Build SQL for the wide feature table, with one row per series."""
    return f"""
    WITH days AS MATERIALIZED ({filled(points)})
    SELECT {SERIES}, data_points, mean, std, skewness, kurtosis, iqr, stability, slope, entropy_bits,
        acf1, acf7, acf30, acf90, persistence, zero_crossings, peaks, outlier_ratio, changepoint_count
    FROM (
        SELECT {SERIES}, count(*) FILTER (observed) AS data_points, avg(value) AS mean, stddev_pop(height) AS std
        FROM ({_with_min_offset("days")}) GROUP BY ALL)
    LEFT JOIN (
        SELECT * FROM ({_shapes("days")}) JOIN ({_entropies("days")}) USING ({SERIES})
        JOIN ({_persistences("days")}) USING ({SERIES}, n) JOIN ({_turning_points("days")}) USING ({SERIES})
        JOIN ({detectors("days")}) USING ({SERIES})) USING ({SERIES})
    """


_FILLED = f"({filled()})"

SERIES_SHAPE_FEATURES = _shapes(_FILLED)
SERIES_ENTROPY = _entropies(_FILLED)
SEASONALITY_AUTOCORRELATION = _autocorrelations(_FILLED)
AUTOCORRELATION_PERSISTENCE = _persistences(_FILLED)
TURNING_POINTS = _turning_points(_FILLED)
SERIES_FEATURES = features()
ROLLING_VARIANCE = (
    f"SELECT {SERIES}, day, width, variance FROM ({_rolling_variance(_FILLED)})"
)
CHANGEPOINT_DATES = changepoints()

OUTLIER_DAYS = f"""
WITH days AS ({observed()})
SELECT {SERIES}, day, value, lower_fence, upper_fence FROM ({_with_iqr_fences("days")}) WHERE beyond AND n >= 10 AND q1 < q3
"""

OUTLIER_COOCCURRENCE = f"""
WITH flagged AS (SELECT {SERIES}, day, count(*) OVER (PARTITION BY {SERIES}) AS outliers FROM ({OUTLIER_DAYS})),
pairs AS (
    SELECT job_idx, a.metric_id AS metric_id_a, b.metric_id AS metric_id_b,
        a.outliers AS outliers_a, b.outliers AS outliers_b, count(*) AS shared_days
    FROM flagged AS a JOIN flagged AS b USING (job_idx, day) WHERE a.metric_id < b.metric_id GROUP BY ALL)
SELECT pairs.*, (n * shared_days - outliers_a * outliers_b)
    / sqrt(outliers_a * (n - outliers_a) * outliers_b * (n - outliers_b)) AS phi
FROM pairs JOIN (SELECT job_idx, count(DISTINCT day) AS n FROM ({observed()}) GROUP BY ALL) USING (job_idx)
WHERE phi >= 0.5
"""

CUSTOM_SERIES_FEATURES = f"""
WITH days AS ({filled()}),
wide AS (
    SELECT {SERIES}, any_value(stability) AS stability, median(by_day) AS daily_change,
        median(by_week) AS weekly_change, max(peak - value) AS max_drawdown,
        CASE WHEN min(value) > 0 THEN exp(avg(CASE WHEN value > 0 THEN ln(value) END)) END AS geometric_mean
    FROM (
        SELECT *, abs(value - lag(value) OVER series) AS by_day, abs(value - lag(value, 7) OVER series) AS by_week,
            max(value) OVER series AS peak
        FROM days WINDOW series AS ({_ORDERED}))
    JOIN ({_shapes("days")}) USING ({SERIES}) GROUP BY {SERIES})
SELECT {SERIES}, feature, CASE WHEN isfinite(number) THEN number END AS value, value IS NULL AS failed
FROM wide UNPIVOT INCLUDE NULLS (
    number FOR feature IN (stability, daily_change, weekly_change, max_drawdown, geometric_mean))
"""
