"""A warehouse's metric catalog and fact table, kept in sync.

Each point is stored in exactly one of three places: the adopted seed files, monthly chunks that supersede whole months
of those files, or the recent points that ``compact`` has not yet merged into chunks. An upsert appends to the recent
points and uses an anti join to rewrite only the months that already contain one of its keys.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from daymark.clock import start_of_day
from daymark.functions.calendar import midnight
from daymark.operators.catalog import (
    POINT_KEY,
    SERIES_ID,
    SERIES_NAME,
    join_series,
    with_canonical_names,
    build_new_catalog_entries,
    series_ids,
)
from daymark.operators.daily import estimate_num_partitions
from daymark.operators.skew import join_lookup, materialize_and_check_broadcast
from daymark.session import broadcast_limit, materialize
from daymark.sources.tables import SCHEMAS, table_path
from daymark.storage.chunks import (
    PARTITION_COLUMNS,
    POINT_SCHEMA,
    job_bucket,
    month_of,
    point_month,
    read_chunks,
    write_chunks,
)
from daymark.storage.warehouse import Table, Warehouse

# Limit the gaps that a time predicate excludes, to keep query planning cheap.
_MAX_GAPS = 32
# Size of a row that contains only a point's key.
_KEY_BYTES = 32
_SERIES_BUCKETS = "series_buckets"

CATALOG = Table("metric_catalog", SCHEMAS["metric_catalog"])
ADOPTED = Table("adopted_points", POINT_SCHEMA)
CHUNKS = Table("point_chunks", POINT_SCHEMA)
RECENT = Table("recent_points", POINT_SCHEMA)


def _in_months(months: Collection[date]) -> Column:
    """Express ``point_month().isin(months)`` as timestamp ranges that can be pushed down to Parquet."""
    edges = set()
    for month in months:
        edges ^= {
            month.toordinal(),
            month.toordinal() + monthrange(month.year, month.month)[1],
        }
    if len(edges) > 2 * _MAX_GAPS:
        return point_month().isin(list(months))
    ts = col("metric_timestamp")
    bounds = [edge - date(1970, 1, 1).toordinal() for edge in sorted(edges)]
    ranges = batched([midnight(date_from_unix_date(lit(day))) for day in bounds], 2)
    return reduce(
        or_, [(ts >= start) & (ts < end) for start, end in ranges], lit(False)
    )


def build_pushdown_filter(points: DataFrame, any_job: bool = False) -> Column:
    """Build a Parquet pushdown predicate from literal timestamp and job bounds that cover every key in ``points``.

    The largest gaps between their months are excluded, so an old backfill does not scan all the years since.
    """
    ts = unix_micros("metric_timestamp")
    job = col("job_idx")
    stats = (
        points.groupBy(point_month())
        .agg(F.min(ts), F.max(ts), F.min(job), F.max(job))
        .collect()
    )
    if not stats:
        return lit(False)
    ts_ranges = sorted(row[1:3] for row in stats)
    job_bounds = [bound for row in stats for bound in row[3:]]
    gaps = nlargest(
        _MAX_GAPS,
        [(a[1], b[0]) for a, b in pairwise(ts_ranges)],
        key=lambda gap: gap[1] - gap[0],
    )
    bounds = [
        timestamp_micros(lit(bound))
        for bound in sorted([ts_ranges[0][0], *chain(*gaps), ts_ranges[-1][1]])
    ]
    time_filter = reduce(
        or_, [col("metric_timestamp").between(*span) for span in batched(bounds, 2)]
    )
    return (
        time_filter
        if any_job
        else time_filter & job.between(min(job_bounds), max(job_bounds))
    )


def _filter_matching_metrics(catalog: DataFrame, series: DataFrame) -> DataFrame:
    """Keep the entries that match ``series`` on ``job_id`` and ``metric_name``, so that only those are parsed."""
    metrics = series.select("job_id", "metric_name").distinct()
    return join_lookup(
        catalog, metrics, metrics.columns, ["metric_id"], "left_semi", salts=4
    )


def _filter_by_keys(
    points: DataFrame,
    arriving: DataFrame,
    how: str,
    key_count: int | None = None,
    point_count: int | None = None,
) -> DataFrame:
    """Semi or anti join ``points`` against the keys of ``arriving``. A side is counted only if its size is not given.

    Keys too large to broadcast are repartitioned based on the size of both sides, and Spark shuffles the points to
    match. Otherwise each task would sort more and more rows, because points take up few shuffle bytes.
    """
    spark = points.sparkSession
    keys = arriving.select(*POINT_KEY)
    key_count = keys.count() if key_count is None else key_count
    if key_count * _KEY_BYTES >= broadcast_limit(spark):
        point_count = points.count() if point_count is None else point_count
        keys = keys.repartition(
            estimate_num_partitions(spark, key_count + point_count), *POINT_KEY
        )
    return points.join(keys, POINT_KEY, how)


class FactStore:
    """Reads and upserts points. A new warehouse is initialized from the tables in ``seed_folder``."""

    def __init__(self, warehouse: Warehouse, seed_folder: str | None = None) -> None:
        self.warehouse = warehouse
        if seed_folder:
            with warehouse.transaction():
                warehouse.adopt(CATALOG, table_path(seed_folder, "metric_catalog"))
                warehouse.adopt(ADOPTED, table_path(seed_folder, "metric_points"))

    def catalog(self) -> DataFrame:
        """Return all catalog entries."""
        return self.warehouse.read(CATALOG)

    def _series_buckets(self) -> int:
        return self.warehouse.mark(_SERIES_BUCKETS) or 1

    def _chunks(self, months: Collection[date] | None = None) -> DataFrame:
        folders = [
            path
            for path in self.warehouse.folders(CHUNKS)
            if months is None or month_of(path) in months
        ]
        return read_chunks(self.warehouse.spark, folders, self._series_buckets())

    def _adopted(self) -> DataFrame:
        return self.warehouse.read(ADOPTED).filter(
            ~_in_months(list(map(month_of, self.warehouse.folders(CHUNKS))))
        )

    def _settled(self, months: Collection[date] | None = None) -> DataFrame:
        seed_points = (
            self._adopted()
            if months is None
            else self._adopted().filter(_in_months(months))
        )
        return seed_points.unionByName(self._chunks(months).drop(*PARTITION_COLUMNS))

    def points(self, month: date | None = None) -> DataFrame:
        """Return the current points, optionally limited to the month that starts on ``month``."""
        if month is None:
            return self._settled().union(self.warehouse.read(RECENT))
        return self._settled([month]).union(
            self.warehouse.read(RECENT).filter(_in_months([month]))
        )

    def points_of(self, series: DataFrame) -> DataFrame:
        """Return the points for ``series`` (one row per series), joined with its other columns.

        Chunks are pruned to the job buckets of those series. Chunks bucketed by series are never shuffled: if
        ``series`` is too large to broadcast, it is shuffled to match their bucketing.
        """
        series, can_broadcast = materialize_and_check_broadcast(series)
        buckets, *job_bounds = series.agg(
            collect_set(job_bucket()), F.min("job_idx"), F.max("job_idx")
        ).first()
        job_filter = col("job_idx").between(*map(lit, job_bounds))
        chunks = (
            self._chunks()
            .filter(col("bucket").isin(buckets) & job_filter)
            .drop(*PARTITION_COLUMNS)
        )
        unchunked = (
            self._adopted().union(self.warehouse.read(RECENT)).filter(job_filter)
        )
        if can_broadcast or self._series_buckets() == 1:
            return join_series(unchunked.unionByName(chunks), series)
        return join_series(unchunked, series).unionByName(
            chunks.join(series, SERIES_ID)
        )

    def written_points(self) -> DataFrame:
        """Return the points stored outside the seed files, which include all upserted points."""
        return self.warehouse.read(RECENT).unionByName(
            self._chunks().drop(*PARTITION_COLUMNS)
        )

    def loaded_points(self) -> DataFrame:
        """Return the current points that were loaded from a store response."""
        return self.written_points().filter(col("response_id").isNotNull())

    def _look_up(self, series: DataFrame) -> DataFrame:
        """Return the distinct series names with their ids, which are null for unregistered series."""
        names = series.select(*SERIES_NAME).distinct()
        entries = _filter_matching_metrics(
            self.catalog(), series.withColumn("job_id", col("job"))
        )
        return materialize(names.join(series_ids(entries), SERIES_NAME, "left"))

    def _add_unknown(self, id_lookup: DataFrame) -> DataFrame:
        catalog = self.catalog()
        unregistered = id_lookup.filter(col("job_idx").isNull()).select(*SERIES_NAME)
        if unregistered.isEmpty():
            return catalog.limit(0)
        return self.warehouse.append(
            CATALOG, build_new_catalog_entries(unregistered, catalog)
        )

    def register(self, series: DataFrame) -> DataFrame:
        """Add any missing series to the catalog and return the new entries."""
        return self._add_unknown(
            self._look_up(materialize(series.select(*SERIES_NAME).distinct()))
        )

    def with_ids(self, series: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Replace series names with series ids, registering new series first.

        Pass rows before exploding their point arrays, so that label strings are shuffled once per series rather than
        once per point. The input is read several times. ``spread_by`` distinguishes rows within a series for salting.
        """
        id_lookup = self._look_up(series)
        new_entries = self._add_unknown(id_lookup).withColumnsRenamed(
            {"job_id": "job", "metric_labels": "labels"}
        )
        ids = id_lookup.dropna(subset="job_idx").unionByName(new_entries)
        return join_lookup(series, ids, SERIES_NAME, spread_by, salts=4).drop(
            *SERIES_NAME
        )

    def with_names(self, points: DataFrame, tasks: int | None = None) -> DataFrame:
        """Add each series' job, metric name and labels to stored points. See ``join_lookup`` for ``tasks``."""
        return join_series(points, with_canonical_names(self.catalog()), tasks=tasks)

    def with_sources(
        self, points: DataFrame, sources: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Join stored points to their series names and to the ``sources`` rows that they were written from.

        The points are counted first to scale the parallelism of both joins, assuming about one source row per point.
        """
        tasks = estimate_num_partitions(points.sparkSession, 2 * points.count())
        return self.with_names(
            points.repartition(tasks, *on).join(sources, list(on)), tasks
        )

    def with_replaced(
        self, written: DataFrame, previous_points: DataFrame, salts: int = 8
    ) -> DataFrame:
        """Add names and ``replaced``: whether ``previous_points`` had the timestamp under any entry of the same name.

        The name join is salted: each series' points are split across ``salts`` salts and its name is replicated to each.
        """
        written_entries = join_lookup(
            self.catalog(),
            written.select(*SERIES_ID).distinct(),
            SERIES_ID,
            SERIES_ID,
            "left_semi",
            1,
        )
        min_id = F.min(struct(*SERIES_ID)).over(Window.partitionBy(*SERIES_NAME))
        entries = materialize(
            with_canonical_names(
                _filter_matching_metrics(self.catalog(), written_entries)
            ).withColumn("lowest", min_id)
        )
        candidates = join_series(
            previous_points.filter(build_pushdown_filter(written, any_job=True)),
            entries.drop(*SERIES_NAME),
        )
        existing_keys = (
            candidates.select("lowest.*", "metric_timestamp")
            .distinct()
            .withColumn("replaced", lit(True))
        )
        flagged = written.join(existing_keys, POINT_KEY, "left").fillna(
            False, ["replaced"]
        )
        return join_lookup(
            flagged,
            entries.drop("lowest"),
            SERIES_ID,
            ["metric_timestamp"],
            salts=salts,
        )

    def _rewrite(
        self, months: Collection[date], arriving: DataFrame, count: int | None = None
    ) -> None:
        """Rewrite the chunks for ``months``, upserting their ``count`` incoming points into the seed and chunk data."""
        arriving = arriving.filter(_in_months(months))
        merged = _filter_by_keys(
            self._settled(months), arriving, "left_anti", count
        ).unionByName(arriving)
        outdated = [
            path for path in self.warehouse.folders(CHUNKS) if month_of(path) in months
        ]
        added = write_chunks(
            merged, self.warehouse.new_folder(CHUNKS), self._series_buckets()
        )
        self.warehouse.swap(CHUNKS, outdated, added)

    def _store_recent(
        self, write: Callable[[Table, DataFrame], DataFrame], points: DataFrame
    ) -> tuple[DataFrame, int]:
        """Store recent points using ``write`` and return them with the row count observed during the write."""
        observation = Observation()
        stored = write(
            RECENT, points.observe(observation, F.count("*").alias("points"))
        )
        return stored, observation.get["points"]

    def upsert(self, points: DataFrame) -> DataFrame:
        """Upsert points, unique by series and timestamp, and return them as stored. New keys trigger no rewrite."""
        warehouse = self.warehouse
        with warehouse.transaction():
            previous = warehouse.read(RECENT)
            written, written_count = self._store_recent(warehouse.append, points)
            stored = (
                self._settled()
                .withColumn("month", point_month())
                .unionByName(previous, allowMissingColumns=True)
            )
            replaced = _filter_by_keys(
                stored.filter(build_pushdown_filter(written)),
                written,
                "left_semi",
                written_count,
            )
            superseded_count, months = replaced.agg(
                count_if(isnull("month")), collect_set("month")
            ).first()
            if superseded_count or months:
                previous_count = previous.count()
                recent = _filter_by_keys(
                    previous, written, "left_anti", written_count, previous_count
                ).unionByName(written)
                _, remaining_count = self._store_recent(
                    warehouse.replace, recent.filter(~_in_months(months))
                )
                if months:
                    self._rewrite(
                        months,
                        recent,
                        previous_count
                        - superseded_count
                        + written_count
                        - remaining_count,
                    )
        return written

    def compact(self) -> None:
        """Merge the recent points into their monthly chunks and compact the catalog's small files."""
        recent = self.warehouse.read(RECENT)
        with self.warehouse.transaction():
            if months := recent.agg(collect_set(point_month())).first()[0]:
                self._rewrite(months, recent)
            self.warehouse.set_folders(RECENT, [])
        self.warehouse.compact(CATALOG)

    def reorganize(
        self, first_month: date, series_buckets: int | None = None
    ) -> DataFrame:
        """Rewrite all points from ``first_month`` onward as chunks and return them with ``month`` and ``bucket``.

        ``series_buckets`` also applies to all later chunks. It defaults to the current setting, initially 1.
        """
        retained = self.points().filter(
            col("metric_timestamp") >= lit(start_of_day(first_month))
        )
        series_buckets = series_buckets or self._series_buckets()
        with self.warehouse.transaction():
            self.warehouse.set_folders(
                CHUNKS,
                write_chunks(
                    retained, self.warehouse.new_folder(CHUNKS), series_buckets
                ),
            )
            self.warehouse.set_mark(_SERIES_BUCKETS, series_buckets)
            for table in (ADOPTED, RECENT):
                self.warehouse.set_folders(table, [])
        return self._chunks()

    def drop_chunks_before(self, first_month: date) -> None:
        """Remove the chunks before ``first_month`` from the manifest without reading them."""
        expired = [
            path
            for path in self.warehouse.folders(CHUNKS)
            if month_of(path) < first_month
        ]
        self.warehouse.swap(CHUNKS, expired, [])
