"""The return panel: symbols with sufficient coverage, aligned to a shared trading calendar.

Panel models never build a symbol-by-symbol or day-by-day matrix. They repeatedly multiply the
distributed rows by a small block of vectors indexed by day, then apply the solution to each row.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, explode, size, sort_array

from candlewick.operators.daily import collect_return_series
from candlewick.session import cached
from candlewick.workspace import materialize

MIN_COVERAGE_PERCENT = 90

_MOST_VECTORS, _FEWEST_VECTORS = 512, 8
_CELLS_PER_PASS = 2**20
_PARTIAL_SUMS_PER_TASK = 16
_MIN_NORM = 1e-10


@dataclass(frozen=True)
class Panel:
    """Standardised daily returns, stored in ``series`` as one row per symbol.

    Each row has a ``volatility`` and a ``shape``: the centred returns as a unit vector of dimension
    ``width``. The dot product of two such vectors is the correlation between their symbols.
    """

    series: DataFrame
    symbol_count: int
    width: int

    def total(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``batch_fn(unit_returns, volatilities)`` over all batches and return it flattened."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = (
                batch_fn(lists_to_matrix(b["shape"]), b["volatility"].to_numpy())
                for b in batches
            )
            return _sum_terms(terms)

        def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _sum_terms(
                np.frombuffer(cell.as_buffer()) for b in batches for cell in b["sum"]
            )

        partial_sums = self.series.select("shape", "volatility").mapInArrow(
            sum_partition, "sum binary"
        )
        num_partitions = self.series.rdd.getNumPartitions()
        while num_partitions > _PARTIAL_SUMS_PER_TASK:
            num_partitions = math.ceil(num_partitions / _PARTIAL_SUMS_PER_TASK)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                sum_partials, "sum binary"
            )
        return sum(np.frombuffer(row["sum"]) for row in partial_sums.collect())

    def krylov_spaces(
        self,
        initial_vector: np.ndarray | None = None,
        row_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield orthonormal bases V of growing block Krylov subspaces, each with its product Z'ZV.

        Z holds the unit return vectors selected by ``row_filter``. The first basis spans random
        vectors and ``initial_vector``. Each iteration extends the basis with the orthogonalised
        products of the previous block, until they add no new directions.
        """

        def multiply_by_gram(block: np.ndarray) -> np.ndarray:
            def batch_product(
                unit_returns: np.ndarray, volatilities: np.ndarray
            ) -> np.ndarray:
                selected = (
                    unit_returns[row_filter(unit_returns, volatilities)]
                    if row_filter
                    else unit_returns
                )
                return selected.T @ (selected @ block)

            return self.total(batch_product).reshape(block.shape)

        block_size = np.clip(
            _CELLS_PER_PASS // self.width, _FEWEST_VECTORS, _MOST_VECTORS
        )
        vectors = np.random.default_rng(0).standard_normal((self.width, block_size))
        if initial_vector is not None:
            vectors[:, 0] = initial_vector / np.linalg.norm(initial_vector)
        basis = products = np.empty((self.width, 0))
        while (block := _orthonormalize_against(vectors, basis)).size:
            vectors = multiply_by_gram(block)
            basis = np.hstack([basis, block])
            products = np.hstack([products, vectors])
            yield basis, products


def build_panel(bars: DataFrame) -> Panel:
    """Build the panel from symbols with returns on at least ``MIN_COVERAGE_PERCENT`` of dates.

    Missing returns are filled with zero and constant series are dropped.
    """
    with cached(collect_return_series(bars)) as series:
        days = series.select(explode("days").alias("day"))
        calendar = np.array(days.select(sort_array(collect_set("day"))).first()[0])

        def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_standardize_returns(batch, calendar) for batch in batches)

        eligible_series = series.filter(
            size("days") * 100 >= MIN_COVERAGE_PERCENT * len(calendar)
        )
        schema = "symbol string, volatility double, shape array<double>"
        panel_df = materialize(eligible_series.mapInArrow(standardize, schema), "panel")
    return Panel(panel_df, panel_df.count(), len(calendar))


def project_onto(directions: np.ndarray) -> Column:
    """Return the dot products of a row's ``shape`` with each column of ``directions``."""

    def project(unit_returns: pa.Array) -> pa.Array:
        return matrix_to_lists(lists_to_matrix(unit_returns) @ directions)

    return arrow_udf(project, "array<double>")("shape")


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _standardize_returns(
    series: pa.RecordBatch, calendar: np.ndarray
) -> pa.RecordBatch:
    returns = np.zeros((len(series), len(calendar)))
    row_indices = pc.list_parent_indices(series["days"]).to_numpy()
    column_indices = np.searchsorted(
        calendar, pc.list_flatten(series["days"]).to_numpy()
    )
    returns[row_indices, column_indices] = pc.list_flatten(series["returns"]).to_numpy()

    has_variance = np.ptp(returns, axis=1) > 0
    centred = returns[has_variance] - returns[has_variance].mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1)
    return pa.record_batch(
        {
            "symbol": series["symbol"].filter(has_variance),
            "volatility": norms / np.sqrt(len(calendar) - 1),
            "shape": matrix_to_lists(centred / norms[:, None]),
        }
    )


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return orthonormal columns spanning the part of ``vectors`` orthogonal to ``basis``."""
    residuals = vectors - basis @ (basis.T @ vectors)
    directions, singular_values, _ = np.linalg.svd(residuals, full_matrices=False)
    new_directions = directions[
        :, singular_values > _MIN_NORM * max(np.linalg.norm(vectors), 1)
    ]
    # Reorthogonalise: directions with small singular values carry rounding error along the basis.
    return np.linalg.qr(new_directions - basis @ (basis.T @ new_directions)).Q


def _sum_terms(terms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(terms, None)
    if first is not None:
        yield pa.record_batch({"sum": [sum(terms, first).tobytes()]})
