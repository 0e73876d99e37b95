"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

import uuid
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> Self:
        return type(self)(self._spark, f"{self._location}/{child}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match ``pattern``."""
        statuses = self._system.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Fetch all paths as a single string, since every Py4J call is a round trip to the JVM.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = _to_scala_seq(self._spark, paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and delete it on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self._location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def move_to(self, target: Self) -> None:
        """Rename this file or directory. Fails if ``target`` already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, text: str, drafts: Self) -> None:
        """Create this file atomically by writing a temporary file in ``drafts`` and renaming it."""
        temp_file = drafts / f"_{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df`` without collecting the list into Python."""
    spark = df.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, df._jdf.inputFiles()), encoder
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )
