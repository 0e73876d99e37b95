"""Tables registered in the session catalog, readable by any SQL client.

Tables are created in the catalog's default format. Data is staged and validated before a table is
modified. Whether an overwrite is atomic for readers depends on that format.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, unix_micros
from pyspark.sql.types import DataType, StructType

from candlewick.schemas import conform_to_schema, build_schema, create_empty_df
from candlewick.session import session_settings
from candlewick.sources.store import (
    CATALOG_PREFIX,
    ALL_PARTITIONS,
    StagedWrite,
    TableLayout,
    Partition,
    BaseTable,
    build_completeness_aggregates,
    partition_value,
    validate_completeness,
)
from candlewick.sources.table import Table
from candlewick.workspace import materialize

# Catalog tables take their overwrite mode from the session config, which is shared across threads.
_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_LOCK = Lock()


def open_table(spark: SparkSession, location: str, layout: TableLayout) -> BaseTable:
    """The table that a location like ``catalog:silver.ohlcv`` names, or the one in a folder."""
    table_cls = CatalogTable if location.startswith(CATALOG_PREFIX) else Table
    return table_cls(spark, location, layout)


def join_location(parent: str, name: str) -> str:
    """Return the location of a table under a directory or a namespace like ``catalog:gold``."""
    return (
        f"{parent}.{name}" if parent.startswith(CATALOG_PREFIX) else f"{parent}/{name}"
    )


@dataclass(frozen=True)
class CatalogTable(BaseTable):
    """A catalog table. DataFrames read from it may be invalidated by the next write."""

    @property
    def name(self) -> str:
        """The table's SQL identifier."""
        return self.location.removeprefix(CATALOG_PREFIX)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def schema(self) -> StructType:
        declared = self.layout.schema
        stored = self.spark.table(self.name).schema if self.exists() else []
        return StructType(
            [
                *declared,
                *[field for field in stored if field.name not in declared.names],
            ]
        )

    def last_written(self) -> datetime | None:
        micros = (
            self.read_partitions().select(unix_micros(F.max("processed_at"))).first()[0]
        )
        return (
            datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
            if micros
            else None
        )

    def read_partitions(
        self, partitions: Collection[Partition] = ALL_PARTITIONS
    ) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.layout.schema)
        df = conform_to_schema(self.spark.table(self.name), self.schema())
        return df.filter(self._is_within(partitions))

    def write_draft(
        self, df: DataFrame, replacing: Collection[Partition] | None
    ) -> StagedWrite:
        schema = self.schema()
        staged_df = output_df = materialize(conform_to_schema(df, schema), "staged")
        counts = staged_df.agg(*build_completeness_aggregates(schema)).first().asDict()
        validate_completeness(counts, schema)

        is_full_overwrite = replacing == ALL_PARTITIONS
        if (
            replacing
            and not is_full_overwrite
            and (staged_partitions := self.partitions_of(staged_df)) != set(replacing)
        ):
            # An overwrite replaces the partitions in the data (dynamic) or the whole table (static).
            is_full_overwrite = not staged_partitions.issuperset(replacing)
            affected_df = self.read_partitions(
                ALL_PARTITIONS if is_full_overwrite else staged_partitions
            )
            retained_df = materialize(
                affected_df.filter(~self._is_within(replacing)), "staged"
            )
            output_df = staged_df.unionByName(retained_df)
        insert = partial(
            self._insert,
            output_df,
            replacing is None or bool(replacing),
            is_full_overwrite,
        )
        return StagedWrite(counts["*"], lambda: staged_df, insert)

    def _insert(self, df: DataFrame, overwrite: bool, is_full_overwrite: bool) -> None:
        self._create()
        layout = self.layout
        df = df.select(self.spark.table(self.name).columns)
        if layout.rebalance:
            df = df.hint("rebalance", *layout.partition_by)
        if layout.sort_by:
            df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        overwrite_settings = {
            _OVERWRITE_MODE_SETTING: "static" if is_full_overwrite else "dynamic"
        }
        with _OVERWRITE_LOCK, session_settings(self.spark, overwrite_settings):
            df.write.insertInto(self.name, overwrite)

    def _create(self) -> None:
        if self.exists():
            return
        if namespace := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        columns_ddl = self.layout.schema.toDDL()
        partition_columns = ", ".join(self.layout.partition_by)
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) {partition_clause}"
        )

    def _declare_column(self, name: str, data_type: DataType) -> None:
        self._create()
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({build_schema({name: data_type}).toDDL()})"
        )

    def _is_within(self, partitions: Collection[Partition]) -> Column:
        values = list(map(partition_value, self.partition_columns().values()))
        predicates = [
            concat_ws("/", *values[:n]).isin(
                ["/".join(p) for p in partitions if len(p) == n]
            )
            for n in set(map(len, partitions))
        ]
        return reduce(or_, predicates, lit(False))
