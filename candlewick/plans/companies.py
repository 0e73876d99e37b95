"""Queries on the SCD Type 2 company dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.jobs import companies
from candlewick.operators import as_of, dimension
from candlewick.operators.sectors import PORTFOLIO_ATTRIBUTES
from candlewick.plans.inputs import export_json, create_dimension_table
from candlewick.sources import layouts
from candlewick.sources.readers import read_dataset
from candlewick.sources.table import Table
from candlewick.workspace import create_scratch_dir

MERGE_DATE = date(2025, 2, 3)

_VALIDITY_COLUMNS = ("symbol", "effective_from", "effective_to", "is_current")
HISTORY_COLUMNS = (
    *_VALIDITY_COLUMNS,
    *dimension.TRACKED_ATTRIBUTES,
    "market_cap",
    "record_hash",
)


def company_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest Bronze profile, standardized and hashed for the merge."""
    return dimension.get_latest_profiles(_read_profiles(spark, data_dir))


def company_scd2_merge(
    spark: SparkSession, data_dir: str, run_date: date = MERGE_DATE
) -> DataFrame:
    """Merge the latest Bronze profiles into the stored dimension and return the full table."""
    scratch_dir = create_scratch_dir(spark, "company-merge")
    table = create_dimension_table(spark, data_dir, f"{scratch_dir}/dimension")
    bronze_path = export_json(
        spark, data_dir, "bronze_company", f"{scratch_dir}/bronze"
    )
    companies.merge_profiles(spark, bronze_path, table.location, run_date)
    return table.read().drop("processed_at")


def company_scd2_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each company as new, changed, unchanged or missing in the latest snapshot."""
    incoming = dimension.get_latest_snapshot(_read_profiles(spark, data_dir))
    return dimension.classify_changes(
        read_dataset(spark, data_dir, "company_dim"), incoming
    )


def company_scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from historical snapshots and return its version history."""
    location = create_scratch_dir(spark, "company-backfill")
    companies.rebuild_dimension(
        read_dataset(spark, data_dir, "bronze_company"), location
    )
    return (
        Table(spark, location, layouts.COMPANY_DIMENSION_LAYOUT)
        .read()
        .select(*HISTORY_COLUMNS)
    )


def company_type1_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dimension's untracked (Type 1) attributes and return them for every version."""
    table = create_dimension_table(
        spark, data_dir, create_scratch_dir(spark, "company-refresh")
    )
    profiles = read_dataset(spark, data_dir, "bronze_company")
    refreshed = companies.refresh_attributes(profiles, table.location)
    return refreshed.select(
        *_VALIDITY_COLUMNS,
        "record_hash",
        *dimension.UNTRACKED_ATTRIBUTES,
        "was_refreshed",
    )


def company_dim_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per company, even if several versions are flagged as current."""
    attributes = [
        *PORTFOLIO_ATTRIBUTES,
        "short_name",
        "exchange",
        "currency",
        "country",
    ]
    return as_of.get_current_attributes(
        read_dataset(spark, data_dir, "company_dim"), attributes
    )


def company_dim_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies and their attributes as of each month end."""
    attributes = ["short_name", "sector", "industry", "exchange", "country"]
    return as_of.build_month_end_universe(
        read_dataset(spark, data_dir, "company_dim"), attributes
    )


def company_dim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies whose versions violate an SCD Type 2 integrity rule."""
    return dimension.audit_versions(read_dataset(spark, data_dir, "company_dim"))


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked attribute between snapshots, with old and new values."""
    return dimension.build_change_log(_read_profiles(spark, data_dir))


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension.standardize_profiles(
        read_dataset(spark, data_dir, "bronze_company")
    )
