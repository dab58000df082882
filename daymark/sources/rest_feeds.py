"""Parse REST feed responses: JSON records with no fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_extract,
)

from daymark.frames import with_computed
from daymark.functions.json_values import as_number, as_text, items, members
from daymark.sources.documents import with_parsed_json

METRIC_PREFIX = "feed_data_"

_HOUR = "(?:[01][0-9]|2[0-3])"
_SIXTY = "[0-5][0-9]"
_ISO_TIME_PATTERN = rf"{_HOUR}(?::{_SIXTY}(?::{_SIXTY}(?:[.,][0-9]+)?)?)?(?:Z|[+-]{_HOUR}(?::?{_SIXTY})?)?"
_ISO_DATE_OR_TIME_PATTERN = (
    rf"\A(?!0000)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[T ]{_ISO_TIME_PATTERN})?\z"
)


def parse_feed_metrics(responses: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Return one row per numeric field of each record in the successful responses.

    A record is dropped only if it has a valid business date that differs from the requested date. Booleans and
    quoted numbers are not treated as numeric.
    """
    document = col("document")
    record = col("members")
    exploded_records = posexplode(coalesce(items(document), array(document))).alias(
        "record_pos", "record"
    )
    record_date = regexp_extract(
        as_text(record["business_date"]), _ISO_DATE_OR_TIME_PATTERN, 1
    ).try_cast("date")
    fields_df = (
        with_parsed_json(responses.filter(col("http_status") == 200), "body")
        .select("response_id", "feed", "requested_date", exploded_records)
        .transform(with_computed, members=members(col("record")))
        .filter(coalesce(record_date == col("requested_date"), lit(True)))
        .select("*", explode(record).alias("name", "content"))
    )
    return (
        with_computed(fields_df, value=as_number(col("content")))
        .filter(col("value").isNotNull())
        .select(
            "response_id",
            "record_pos",
            concat(lit(prefix), "name").alias("metric_name"),
            "feed",
            col("requested_date").alias("business_date"),
            "value",
        )
    )
