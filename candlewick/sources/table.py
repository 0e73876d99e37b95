"""Partitioned directory tables with atomic commits: writes are staged, then published.

Overwriting files in place can lose rows if a job fails midway, and prevents a job from reading the
data it replaces. Instead, each write uses Spark's standard writer to create its own directories
under the partitions. These become visible once a version file named after the write exists::

    <location>/data/year=2024/month=10/write=<time>_<id>.replace/part-00000.parquet
    <location>/versions/<time>_<id>

A partition consists of its latest ``replace`` directory and any later ``add`` directories. Files
are never modified or deleted, so earlier versions stay readable. Concurrent writers are not
supported.
"""

import json
import math
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    pmod,
    split,
    substring_index,
    transform,
    url_decode,
)
from pyspark.sql.types import DataType, StructField, StructType

from candlewick.schemas import INT, conform_to_schema, create_empty_df
from candlewick.sources.filesystem import StoragePath
from candlewick.sources.store import (
    CATALOG_PREFIX,
    ALL_PARTITIONS,
    StagedWrite,
    Partition,
    BaseTable,
    TableNotFound,
    build_completeness_aggregates,
    partition_value,
    validate_completeness,
)

BUCKETS_SETTING = "spark.candlewick.symbolBuckets"

_BUCKETS_FILE = "settings/symbol_buckets"
_CORES_PER_BUCKET = 8
_TIME_FORMAT = "%Y%m%dT%H%M%S%f"


class MicroBatch(NamedTuple):
    """A micro-batch's ``name``, and whether it may be a retry of an interrupted attempt."""

    name: str
    may_repeat: bool = True


def is_table_directory(spark: SparkSession, location: str) -> bool:
    """Return whether a directory was written by ``Table``, even if nothing was published."""
    return (StoragePath(spark, location) / _BUCKETS_FILE).exists()


def partition_of(folder: str) -> Partition:
    """Parse the partition values, as strings, from the path of a write directory."""
    return tuple(unquote(part.split("=", 1)[1]) for part in folder.split("/")[:-1])


def symbol_bucket(num_buckets: int, symbol: Column | str = "symbol") -> Column:
    """Hash a symbol into one of ``num_buckets`` buckets."""
    return pmod(F.hash(symbol), lit(num_buckets))


def get_bucket_count(spark: SparkSession, setting_path: StoragePath) -> int:
    """Return the bucket count stored at ``setting_path``, or the default for new tables."""
    if setting_path.exists():
        return int(setting_path.read_text())
    default_count = math.ceil(spark.sparkContext.defaultParallelism / _CORES_PER_BUCKET)
    return int(spark.conf.get(BUCKETS_SETTING, str(default_count)))


@dataclass(frozen=True)
class Table(BaseTable):
    """A directory-based table. Reads return snapshots that later writes do not affect.

    If ``batch`` is set, writes are named after it, which makes micro-batch retries idempotent.
    """

    batch: MicroBatch | None = None

    def __post_init__(self) -> None:
        if self.location.startswith(CATALOG_PREFIX):
            raise ValueError(f"this job needs a folder, not {self.location}")

    def as_given(self) -> Self:
        """Return a copy that skips rebalancing and writes one file per task and partition."""
        return replace(self, layout=replace(self.layout, rebalance=False))

    def exists(self) -> bool:
        return self._path("versions").exists()

    def schema(self) -> StructType:
        settings_dir = self._path("settings")
        added_fields = [
            json.loads((settings_dir / name).read_text())
            for name in settings_dir.glob("column-*")
        ]
        added_fields = [
            field
            for field in added_fields
            if field["name"] not in self.layout.schema.names
        ]
        return StructType(
            [*self.layout.schema, *map(StructField.fromJson, added_fields)]
        )

    def versions(self) -> list[datetime]:
        """Return the timestamps of all published versions, oldest first."""
        return list(map(_parse_timestamp, self._path("versions").glob("*")))

    def last_written(self) -> datetime | None:
        return max(self.versions(), default=None)

    def version_at(self, as_of: datetime) -> datetime:
        """Return the timestamp of the latest version at or before ``as_of``."""
        earlier_versions = [version for version in self.versions() if version <= as_of]
        if not earlier_versions:
            raise TableNotFound(f"{self.location} as of {as_of}")
        return earlier_versions[-1]

    def partition_columns(self) -> dict[str, Column]:
        bucket_column = (
            {"symbol_bucket": symbol_bucket(self._buckets)}
            if self.layout.bucketed
            else {}
        )
        return super().partition_columns() | bucket_column

    def held_partitions(self, candidates: Collection[Partition]) -> set[Partition]:
        """Return the candidate partitions that have a published write, without scanning data."""
        return set(map(partition_of, self._published_folders(candidates)))

    def read_partitions(
        self, partitions: Collection[Partition] = ALL_PARTITIONS
    ) -> DataFrame:
        return self._scan(self._published_folders(partitions))

    def read_as_of(self, as_of: datetime) -> DataFrame:
        """Read the version that was current at ``as_of`` (time travel)."""
        return self._scan(
            self._published_folders(ALL_PARTITIONS, self.version_at(as_of))
        )

    def read_symbol(self, symbol: str) -> DataFrame:
        """Read one symbol's rows with bucket pruning. Time filters prune further partitions."""
        predicate = col("symbol") == symbol
        if self.layout.bucketed:
            predicate &= col("symbol_bucket") == symbol_bucket(
                self._buckets, lit(symbol)
            )
        return self._scan(self._published_folders(ALL_PARTITIONS), predicate)

    def files(self) -> DataFrame:
        """Return the ``partition`` and ``length`` of each data file in the current version."""
        paths = [
            f"{self.location}/data/{name}"
            for name in self._published_folders(ALL_PARTITIONS)
        ]
        files_df = self.spark.read.format("binaryFile").load(paths)
        depth = len(self.partition_columns())
        folders = F.slice(split("path", "/"), -depth - 2, depth)

        def decode_partition_value(folder: Column) -> Column:
            escaped = substring_index(folder, "=", -1)
            return url_decode(F.replace(escaped, lit("+"), lit("%2B")))

        return files_df.select(
            transform(folders, decode_partition_value).alias("partition"), "length"
        )

    def replace_partitions(
        self, partitions: Collection[Partition] | None, df: DataFrame
    ) -> int:
        batch = self.batch
        if (
            batch
            and batch.may_repeat
            and self._path("versions").glob(f"*_{batch.name}")
        ):
            return 0
        return super().replace_partitions(partitions, df)

    def write_draft(
        self,
        df: DataFrame,
        replacing: Collection[Partition] | None,
        version_time: datetime | None = None,
        is_news: bool = True,
    ) -> StagedWrite:
        """Stage a write, optionally backdated to ``version_time``.

        Streaming readers of the table skip the write if ``is_news`` is False.
        """
        now = datetime.now(UTC)
        if (
            version_time
            and not (self.last_written() or version_time) <= version_time <= now
        ):
            raise ValueError(
                f"a version dated {version_time} cannot follow the earlier ones now"
            )
        name = f"{_format_timestamp(version_time or now)}_{self.batch.name if self.batch else uuid.uuid4().hex}"
        is_replace = replacing is None or len(replacing) > 0
        row_count, folders = self._write(
            df, f"{name}.{'replace' if is_replace else 'add'}"
        )
        if replacing is None:
            replacing = {
                partition_of(f)[: len(self.layout.partition_by)] for f in folders
            }
        if is_replace:
            folders = self._replace_exactly(replacing, name, folders)
        changed_folders = folders if is_news else []
        return StagedWrite(
            row_count,
            lambda: self._scan(folders),
            lambda: self.publish(name, changed_folders),
        )

    def publish(self, name: str, changed_folders: Sequence[str]) -> None:
        """Atomically commit a write and record its changed directories for streaming readers."""
        self._create(f"versions/{name}", "\n".join(changed_folders))

    def read_news(self, manifest_df: DataFrame) -> DataFrame:
        """Read the directories listed in ``manifest_df``, which holds lines of version files."""
        return self._scan([line for (line,) in manifest_df.collect()])

    def _write(self, df: DataFrame, label: str) -> tuple[int, list[str]]:
        """Write ``df`` to ``write=<label>`` directories. Return the row count and directories."""
        layout = self.layout
        schema = self.schema()
        partitioning = self.partition_columns()
        if not self._path(_BUCKETS_FILE).exists():
            self._create(_BUCKETS_FILE, str(self._buckets))
        df = conform_to_schema(df, schema).withColumns(partitioning)
        if layout.rebalance:
            df = df.hint("rebalance", *partitioning)

        observation = Observation()
        values = [partition_value(col(name)) for name in partitioning]
        partitions = collect_set(array(*values).cast("array<string>")).alias(
            "_partitions"
        )
        df = df.observe(observation, partitions, *build_completeness_aggregates(schema))
        df = df.withColumn("write", lit(label))
        df = df.sortWithinPartitions(*partitioning, "write", *layout.sort_by)
        writer = df.write.partitionBy(*partitioning, "write")
        writer.save(f"{self.location}/data", layout.file_format, "append")

        # Spark drops the observation when it optimizes away an empty plan.
        if not observation.get:
            return 0, []
        validate_completeness(observation.get, schema)
        return observation.get["*"], self._folders(
            set(map(tuple, observation.get["_partitions"])), label
        )

    def _replace_exactly(
        self, partitions: Collection[Partition], name: str, folders: list[str]
    ) -> list[str]:
        """Truncate target ``partitions`` with no new rows, and make writes to others appends."""

        def get_sibling_folder(folder: str, mode: str) -> str:
            return re.sub("[^/]*$", f"write={name}.{mode}", folder, count=1)

        replacements = {
            get_sibling_folder(old, "replace")
            for old in self._published_folders(partitions)
        }
        for missing_folder in replacements.difference(folders):
            self._path(f"data/{missing_folder}").make_folder()
        renames = {
            src: get_sibling_folder(src, "add")
            for src in folders
            if not _is_within(src, partitions)
        }
        for src, dst in renames.items():
            self._path(f"data/{src}").move_to(self._path(f"data/{dst}"))
        return [renames.get(src, src) for src in folders]

    def _folders(
        self, partitions: Collection[Partition], label: str = "*"
    ) -> list[str]:
        """List staged and published directories of ``partitions`` without a full table listing."""
        if not partitions:
            return []
        level_globs = []
        for level, column in enumerate(self.partition_columns()):
            values = {
                partition[level] if level < len(partition) else "*"
                for partition in partitions
            }
            patterns = {re.sub(r"[^\w.-]+", "*", value) for value in values}
            level_globs.append(f"{column}={{{','.join(patterns)}}}")
        matches = self._path("data").glob("/".join([*level_globs, f"write={label}"]))
        return [folder for folder in matches if _is_within(folder, partitions)]

    def _published_folders(
        self, partitions: Collection[Partition], as_of: datetime | None = None
    ) -> list[str]:
        version_names = self._path("versions").glob("*") if partitions else []
        published = {
            name
            for name in version_names
            if as_of is None or _parse_timestamp(name) <= as_of
        }
        active_folders: dict[str, list[str]] = {}
        for folder in self._folders(partitions) if published else []:
            parent, _, label = folder.rpartition("write=")
            name, mode = label.split(".")
            if name in published:
                active_folders[parent] = (
                    [*active_folders.get(parent, []), folder]
                    if mode == "add"
                    else [folder]
                )
        return [
            folder
            for partition_folders in active_folders.values()
            for folder in partition_folders
        ]

    def _scan(
        self, folders: Sequence[str], predicate: Column | str = "true"
    ) -> DataFrame:
        schema = self.schema()
        data_dir = f"{self.location}/data"
        if not folders:
            return create_empty_df(self.spark, schema)
        bucket_fields = (
            [StructField("symbol_bucket", INT)] if self.layout.bucketed else []
        )
        paths = [f"{data_dir}/{folder}" for folder in folders]
        reader = self.spark.read.schema(StructType([*schema, *bucket_fields])).option(
            "basePath", data_dir
        )
        return (
            reader.load(paths, self.layout.file_format)
            .filter(predicate)
            .select(schema.names)
        )

    def _declare_column(self, name: str, data_type: DataType) -> None:
        field_json = json.dumps(StructField(name, data_type).jsonValue())
        self._create(
            f"settings/column-{_format_timestamp(datetime.now(UTC))}", field_json
        )

    def _create(self, name: str, text: str) -> None:
        self._path(name).create_whole(text, drafts=self._path("settings"))

    def _path(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{name}")

    @cached_property
    def _buckets(self) -> int:
        return get_bucket_count(self.spark, self._path(_BUCKETS_FILE))


def _is_within(folder: str, partitions: Collection[Partition]) -> bool:
    partition = partition_of(folder)
    return any(partition[:length] in partitions for length in range(len(partition) + 1))


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime(_TIME_FORMAT)


def _parse_timestamp(name: str) -> datetime:
    return datetime.strptime(name.partition("_")[0], _TIME_FORMAT).replace(tzinfo=UTC)
