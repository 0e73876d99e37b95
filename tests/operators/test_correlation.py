from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from candlewick.operators import forests
from candlewick.operators.components import connected_components
from tests.builders import NAN
from tests.support import assert_rows_equal, rows_of

RETURN_STRATEGY = st.sampled_from([NAN, 0.0, 0.1, 0.1, -0.03, 0.1000001, 5000.0])


def kruskal(edges: list[tuple]) -> tuple[list[tuple], set[frozenset]]:
    """Return the maximum spanning forest and connected components of ``(source, target, weight)`` edges."""
    components, forest_edges = {}, []
    for source, target, weight in sorted(edges, key=lambda edge: (-edge[2], *edge[:2])):
        source_nodes, target_nodes = (
            components.get(node, frozenset([node])) for node in (source, target)
        )
        if source_nodes != target_nodes:
            components |= dict.fromkeys(
                source_nodes | target_nodes, source_nodes | target_nodes
            )
            forest_edges.append((source, target, weight))
    return forest_edges, set(components.values())


@pytest.fixture(scope="module")
def links():
    """Edges of a clique with many tied weights, a long path, a star and a self-loop."""
    rng = Random(0)
    clique = [
        (f"d{a}", f"d{b}", rng.choice([0.5, 0.7])) for a, b in combinations(range(9), 2)
    ]
    path = [(f"p{n:02d}", f"p{n + 1:02d}", rng.random()) for n in range(30)]
    star = [("hub", f"s{n}", 0.9) for n in range(20)]
    return [*clique, *path, *star, ("loop", "loop", 1.0)]


def name_of(number: int) -> str:
    return f"S{number:05d}"


def create_bars_from_closes(spark, closes: np.ndarray):
    """Create a bars DataFrame from a matrix of closing prices with one row per symbol."""
    symbol_indices, day_indices = np.indices(closes.shape, np.int32).reshape(2, -1)
    symbols = pa.array(map(name_of, range(len(closes)))).take(symbol_indices)
    dates = pa.array(day_indices, pa.date32())
    return spark.createDataFrame(
        pa.table({"symbol": symbols, "trade_date": dates, "close": closes.ravel()})
    )


@pytest.fixture(scope="module")
def market(spark):
    """Bars and their correlation matrix for loosely correlated groups and exact duplicates.

    There are enough symbols for each task to process several tiles.
    """
    rng = np.random.default_rng(0)
    returns = np.tile(rng.normal(0, 0.02, (100, 64)), (29, 1))
    returns += rng.normal(0, 0.012, returns.shape)
    closes = np.cumprod(1 + np.vstack([returns, *[returns[:10]] * 10]), axis=1)
    return create_bars_from_closes(spark, closes), np.corrcoef(
        np.diff(closes) / closes[:, :-1]
    )


def build_correlation_edges(
    correlations: np.ndarray, min_correlation: float
) -> list[tuple]:
    rounded = correlations.round(6)
    pairs = np.argwhere(np.triu(rounded >= min_correlation, 1))
    return [(name_of(a), name_of(b), rounded[a, b]) for a, b in pairs]


def test_maximum_spanning_forest_matches_kruskal(spark, links):
    graph = spark.createDataFrame(links, "source string, target string, weight double")
    assert_rows_equal(forests.maximum_spanning_forest(graph), kruskal(links)[0])


def test_connected_components_handles_long_paths(spark, links):
    graph = spark.createDataFrame(links, "source string, target string, weight double")
    assignments = rows_of(connected_components(graph))
    components = {
        frozenset(node for node, label in assignments if label == component_id)
        for _, component_id in assignments
    }
    assert components == kruskal(links)[1]
    assert len(assignments) == sum(map(len, components))
