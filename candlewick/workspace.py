"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.filesystem import StoragePath

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique scratch directory that lasts until the application exits."""
    scratch_dir = (
        StoragePath(spark, get_shared_dir(spark)) / f"{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


@contextmanager
def scratch_namespace(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a catalog namespace in a scratch directory, yield its name, and drop it on exit."""
    namespace = f"{label}_{uuid.uuid4().hex}"
    scratch_dir = create_scratch_dir(spark, label)
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION :folder", {"folder": scratch_dir})
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to Parquet, which survives executor loss."""
    spark = df.sparkSession
    location = f"{create_scratch_dir(spark, label)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
