"""Common table interface for directory-based tables and tables in the session catalog."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, nullif
from pyspark.sql.types import DataType, StructType

from candlewick.schemas import SchemaError, required_columns
from candlewick.session import cached

CATALOG_PREFIX = "catalog:"

# Partition values as strings. A prefix matches every partition that starts with those values.
Partition = tuple[str, ...]
ALL_PARTITIONS: Collection[Partition] = frozenset({()})

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotFound(LookupError):
    """Raised when a location has no published version, or none as of the requested time."""


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    ``rebalance`` shuffles rows into well-sized files before a write, splitting large partitions.
    A ``bucketed`` directory table subdivides each partition by a hash of the symbol, so that
    updating a few symbols rewrites little data.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    rebalance: bool = True
    bucketed: bool = False


class StagedWrite(NamedTuple):
    """An uncommitted write, available through ``read`` but hidden from others until ``publish``."""

    row_count: int
    read: Callable[[], DataFrame]
    publish: Callable[[], None]


def partition_value(column: Column) -> Column:
    """Convert a partition column to the string value used in its directory name."""
    return coalesce(nullif(column.cast("string"), lit("")), lit(_NULL_PARTITION))


def build_completeness_aggregates(schema: StructType) -> list[Column]:
    """Build aggregates for the row count (``*``) and each required column's non-null count."""
    return [count(name).alias(name) for name in ("*", *required_columns(schema))]


def validate_completeness(counts: Mapping[str, int], schema: StructType) -> None:
    """Raise ``SchemaError`` if the completeness counts show nulls in a required column."""
    columns_with_nulls = [
        name for name in required_columns(schema) if counts[name] < counts["*"]
    ]
    if columns_with_nulls:
        raise SchemaError(f"null in required columns: {', '.join(columns_with_nulls)}")


@dataclass(frozen=True)
class BaseTable(ABC):
    """Base class for tables. Writes create the table if needed and return the row count written."""

    spark: SparkSession
    location: str
    layout: TableLayout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the declared schema plus any columns added later."""

    @abstractmethod
    def last_written(self) -> datetime | None:
        """Return the time of the last write, or None if unknown."""

    @abstractmethod
    def read_partitions(
        self, partitions: Collection[Partition] = ALL_PARTITIONS
    ) -> DataFrame:
        """Read the given partitions. Return an empty DataFrame if the table does not exist."""

    @abstractmethod
    def write_draft(
        self, df: DataFrame, replacing: Collection[Partition] | None
    ) -> StagedWrite:
        """Stage a write that replaces the partitions in ``replacing``, or those in ``df`` if None.

        The write is rejected if any row violates the schema.
        """

    @abstractmethod
    def _declare_column(self, name: str, data_type: DataType) -> None:
        """Register a new column in the table metadata."""

    def read(self) -> DataFrame:
        """Read the whole table, raising ``TableNotFound`` if it does not exist."""
        if not self.exists():
            raise TableNotFound(self.location)
        return self.read_partitions()

    def partition_columns(self) -> dict[str, Column]:
        """Return the partition expressions, keyed by column name."""
        return {name: col(name) for name in self.layout.partition_by}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        values = list(map(partition_value, self.partition_columns().values()))
        return (
            set(map(tuple, df.select(values).distinct().collect())) if values else {()}
        )

    def append(self, df: DataFrame) -> int:
        """Append rows without modifying existing data."""
        return self.replace_partitions((), df)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table."""
        return self.replace_partitions(ALL_PARTITIONS, df)

    def overwrite_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df``, including all their buckets."""
        return self.replace_partitions(None, df)

    def replace_partitions(
        self, partitions: Collection[Partition] | None, df: DataFrame
    ) -> int:
        """Drop the given partitions and append ``df``, which may also span other partitions."""
        staged_write = self.write_draft(df, partitions)
        staged_write.publish()
        return staged_write.row_count

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Rewrite only the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
        if not self.exists():
            return self.append(merge_fn(self.read_partitions(), df))
        with cached(df):
            affected_partitions = self.partitions_of(df)
            return self.replace_partitions(
                affected_partitions,
                merge_fn(self.read_partitions(affected_partitions), df),
            )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> int:
        """Upsert ``df`` on ``key_columns``, which must determine each row's partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(updates_df, list(key_columns), "left_anti")
            return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

        return self.merge(df, apply_updates)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a nullable column without rewriting data files. Existing rows read it as null."""
        schema = self.schema()
        if name not in schema.names:
            self._declare_column(name, data_type)
        elif schema[name].dataType != data_type:
            raise SchemaError(f"column {name} exists with another type")
