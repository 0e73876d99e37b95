"""Helpers for passing columns through an operator and applying a Python function to a column."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PASSTHROUGH_PREFIX = "given_"
_ROWS_PER_SLICE = 256
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(named(name), lit("")).cast("binary")


def stash_columns(
    df: DataFrame, without: str | None = None, **inputs: Column
) -> DataFrame:
    """Prefix the existing columns to avoid name collisions, and add the operator's ``inputs``.

    ``without`` names a column that the operator consumes, which is not passed through.
    """
    passthrough_cols = [
        named(name).alias(_PASSTHROUGH_PREFIX + name)
        for name in df.columns
        if name != without
    ]
    return df.select(
        *passthrough_cols, *[value.alias(name) for name, value in inputs.items()]
    )


def restore_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the stashed columns and append ``result_cols``, replacing any with the same name."""
    stashed_names = {
        name.removeprefix(_PASSTHROUGH_PREFIX): name
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    }
    restored_cols = [
        named(stashed_name).alias(name)
        for name, stashed_name in stashed_names.items()
        if name.lower() not in result_cols
    ]
    return df.select(*restored_cols, *result_cols)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to hold in memory as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)


def values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array, with binary values as bytes and lists as arrays."""
    return batch[name].to_numpy(zero_copy_only=False)


def map_column(
    df: DataFrame,
    name: str,
    value: Column,
    mapper_factory: Callable[[], Callable[[Any], tuple]],
    result_ddl: str,
) -> DataFrame:
    """Replace the column ``name`` with the columns declared in ``result_ddl``, without a shuffle.

    Each task calls ``mapper_factory`` once to create the function that maps a ``value`` to a tuple
    of results. Unless already configured, the session's Arrow batch size limit is set to a value
    suitable for text.
    """
    conf = df.sparkSession.conf
    conf.set(_MAX_BATCH_BYTES_KEY, conf.get(_MAX_BATCH_BYTES_KEY, "4m"))
    stashed_df = stash_columns(df, without=name, value=value)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in slice_batches(batches):
            mapper = mapper or mapper_factory()
            outputs = zip(*map(mapper, values(batch, "value")))
            arrays = [
                pa.array(output, field.type)
                for output, field in zip(outputs, arrow_schema)
            ]
            names = batch.column_names[:-1] + arrow_schema.names
            yield pa.record_batch(batch.columns[:-1] + arrays, names=names)

    output_schema = StructType(stashed_df.schema.fields[:-1] + result_schema.fields)
    # mapInArrow rejects input column names that need quoting, but allows them in its output.
    renamed_df = stashed_df.toDF(
        *[f"carried_{i}" for i in range(len(stashed_df.columns) - 1)], "value"
    )
    return restore_columns(
        renamed_df.mapInArrow(map_batches, output_schema), *result_schema.names
    )


def map_texts(
    docs: DataFrame,
    mapper_factory: Callable[[], Callable[[bytes], tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``map_column`` to the UTF-8 bytes of ``text``, treating null as empty."""
    return map_column(docs, "text", text_bytes(), mapper_factory, result_ddl)
