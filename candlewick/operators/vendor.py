"""Parsing and monitoring of logged vendor responses: CSV price histories and JSON company profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    get,
    inline,
    lit,
    lower,
    max_by,
    nullif,
    posexplode_outer,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType

from candlewick.functions import json_objects
from candlewick.functions.evaluation import evaluate_once
from candlewick.functions.times import parse_leading_date, utc_date
from candlewick.operators.ordering import deduplicate_by_key
from candlewick.schemas import BAR_VALUE_COLUMNS, PROFILE_FIELDS, STRING
from candlewick.workspace import materialize

LOOKBACK_DAYS = 365

_CSV_COLUMNS = ("date", *BAR_VALUE_COLUMNS)


def parse_price_records(
    pulls: DataFrame, watchlist: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one record per tracked symbol and day, with raw values from the latest response.

    Each response has its own CSV header, so columns are resolved by name per response. Only the
    ``lookback_days`` complete days before each pull are included.
    """
    header = split(translate(lower(substring_index("body", "\n", 1)), " ", "_"), ",")
    positions = [
        (array_position(header, name) - 1).alias(name) for name in _CSV_COLUMNS
    ]
    csv_rows = transform(split("body", "\n"), lambda line: split(line, ","))
    pull_columns = ["symbol", "pulled_at", "pull_id"]
    lines = (
        _filter_tracked_responses(pulls, watchlist)
        .select(
            *pull_columns, csv_rows.alias("grid"), struct(*positions).alias("position")
        )
        .select(
            *pull_columns,
            "position",
            posexplode_outer("grid").alias("line_number", "cells"),
        )
        .filter(col("line_number") > 0)
    )
    value_columns = [
        nullif(get("cells", col("position")[name]), lit("")).alias(name)
        for name in _CSV_COLUMNS
    ]
    records = (
        lines.select(*pull_columns, "line_number", *value_columns)
        .withColumn("bar_date", parse_leading_date(col("date")))
        .filter(datediff(utc_date("pulled_at"), "bar_date").between(1, lookback_days))
    )
    latest = deduplicate_by_key(
        records, ["symbol", "bar_date"], ["pulled_at", "pull_id", "line_number"]
    )
    ingested_at = col("pulled_at").alias("ingested_at")
    return latest.select("symbol", "bar_date", *_CSV_COLUMNS, ingested_at)


def parse_latest_profiles(pulls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each tracked symbol's latest well-formed profile, projected to ``PROFILE_FIELDS``.

    ``is_sparse`` flags the nearly empty response that the vendor returns for unknown symbols.
    """
    profile = col("profile")
    attributes = [
        _cast_profile_value(col("values")[field], data_type).alias(name)
        for field, (name, data_type) in PROFILE_FIELDS.items()
    ]
    has_peg_ratio = json_objects.field(profile, "trailingPegRatio").isNotNull()
    values = evaluate_once(json_objects.fields(profile, PROFILE_FIELDS))
    responses = _parse_valid_profiles(_filter_tracked_responses(pulls, watchlist))
    profiles = responses.withColumn("values", values).select(
        "symbol",
        *attributes,
        utc_date("pulled_at").alias("snapshot_date"),
        col("pulled_at").alias("ingested_at"),
        (~json_objects.has_field(profile, "shortName") & ~has_peg_ratio).alias(
            "is_sparse"
        ),
        "pull_id",
    )
    return deduplicate_by_key(profiles, ["symbol"], ["ingested_at", "pull_id"]).drop(
        "pull_id"
    )


def summarize_pull_outcomes(
    pulls: DataFrame, watchlist: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each tracked symbol's record count and pull outcome, which explains a zero count."""
    record_counts = records.groupBy("symbol").agg(count("*").alias("records"))
    call_status = pulls.groupBy(col("ticker").alias("symbol")).agg(
        bool_or(col("error_text").isNull()).alias("was_answered")
    )
    outcome = (
        when(col("records") > 0, "LANDED")
        .when(col("was_answered"), "EMPTY")
        .when(~col("was_answered"), "FAILED")
        .otherwise("NOT_PULLED")
    )
    return (
        watchlist.join(record_counts, "symbol", "left")
        .join(call_status, "symbol", "left")
        .select("symbol", "records", outcome.alias("outcome"))
        .fillna({"records": 0})
    )


def summarize_call_health(pulls: DataFrame) -> DataFrame:
    """Count failed vendor calls and tickers recovered by a retry, per UTC day.

    A ticker counts as recovered if any call failed but its last call of the day, ordered by
    ``pulled_at`` and then ``pull_id``, succeeded.
    """
    is_failure = col("error_text").isNotNull().alias("is_failure")
    calls = col("calls")
    failures = col("failed_calls")
    return (
        pulls.select("pull_id", "ticker", "pulled_at", is_failure)
        .distinct()
        .groupBy(utc_date("pulled_at").alias("pull_date"), "ticker")
        .agg(
            count("*").alias("calls"),
            count_if("is_failure").alias("failed_calls"),
            max_by("is_failure", struct("pulled_at", "pull_id")).alias("failed_last"),
        )
        .groupBy("pull_date")
        .agg(
            F.sum(calls).alias("calls"),
            F.sum(failures).alias("failed_calls"),
            count("*").alias("tickers"),
            count_if((failures > 0) & ~col("failed_last")).alias("recovered_tickers"),
            count_if(failures == calls).alias("unanswered_tickers"),
        )
    )


def detect_schema_drift(pulls: DataFrame) -> DataFrame:
    """Report drift status, frequency and first/last seen times per top-level field and JSON type."""
    profiles = (
        _parse_valid_profiles(pulls.filter(col("error_text").isNull()))
        .select(
            "pull_id",
            "pulled_at",
            json_objects.field_types(col("profile")).alias("fields"),
        )
        .distinct()
    )
    # Append a null sentinel field so the same aggregation also yields the total profile count.
    fields_with_sentinel = concat("fields", array(lit(None)))
    field_counts = (
        profiles.select("pulled_at", inline(fields_with_sentinel))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("profile_count"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
    )
    field_stats = materialize(field_counts, "profile-fields")
    total_profiles = field_stats.select(F.max("profile_count")).scalar()
    return field_stats.filter(col("field").isNotNull()).select(
        "field",
        "json_type",
        _drift_status(col("field"), col("json_type")).alias("status"),
        "profile_count",
        (col("profile_count") / total_profiles).alias("share"),
        "first_seen",
        "last_seen",
    )


def _drift_status(field: Column, json_type: Column) -> Column:
    string_fields = [
        "symbol",
        *(
            name
            for name, (_, data_type) in PROFILE_FIELDS.items()
            if data_type == STRING
        ),
    ]
    expected_type = when(field.isin(string_fields), "string").when(
        field.isin(*PROFILE_FIELDS), "integer"
    )
    return (
        when(expected_type.isNull(), "EXTRA")
        .when((json_type == expected_type) | (json_type == "null"), "OK")
        .otherwise("WRONG_TYPE")
    )


def _filter_tracked_responses(pulls: DataFrame, watchlist: DataFrame) -> DataFrame:
    responses = pulls.filter(col("error_text").isNull()).withColumnRenamed(
        "ticker", "symbol"
    )
    return responses.join(watchlist, "symbol", "left_semi")


def _parse_valid_profiles(responses: DataFrame) -> DataFrame:
    # Explode a zero- or one-element array to drop malformed responses; a filter would re-parse the JSON.
    parsed = array_compact(array(json_objects.parse_object(col("info"))))
    return responses.withColumn("profile", explode(parsed))


def _cast_profile_value(value: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        return json_objects.as_string(value)
    return json_objects.as_integer_text(value).try_cast(data_type)
