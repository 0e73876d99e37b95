from collections import defaultdict
from datetime import date
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from candlewick.operators import ordering
from candlewick.operators.spans import sum_active_spans
from tests.builders import day
from tests.support import assert_rows_equal


def generate_grouped_values() -> dict[str | None, list[int]]:
    rng, groups = Random(0), defaultdict(list)
    for _ in range(600):
        name = rng.choice(["hot"] * 40 + ["a", "b", "z", None])
        groups[name].append(rng.randrange(-50, 50))
    return groups | {"single": [7]}


GROUPS = generate_grouped_values()
ORDERING_OPTIONS = {"group": ["name"], "order": ["position"]}


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        {"name": name, "position": position, "value": value}
        for name, values in GROUPS.items()
        for position, value in enumerate(values)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


@pytest.fixture(scope="module", params=[1, 7, 300], ids="{} blocks".format)
def blocks(request, rows):
    return ordering.compute_range_blocks(rows, ["name", "position"], request.param)


def test_skewed_group_is_split_across_blocks(rows):
    assigned_df = ordering.compute_range_blocks(rows, ["name", "position"], 10).place(
        rows
    )
    block_sizes = [
        row["count"]
        for row in assigned_df.groupBy(assigned_df.columns[-1]).count().collect()
    ]
    assert len(block_sizes) == 10
    assert max(block_sizes) < 2 * sum(block_sizes) / 10


def test_query_plan_scales_to_block_count_for_a_trillion_rows(spark):
    ids_df = spark.range(100_000)
    blocks = ordering.compute_range_blocks(ids_df, ["id"], 2**16)
    aggregates = {"rank": ordering.running_sum(lit(1))}
    ranked_df = ordering.with_running_aggregates(
        ids_df, aggregates, group=[], order=["id"], blocks=blocks
    )
    assert 2 ** len(blocks.levels) == 2**16
    assert ranked_df.filter("rank = id + 1").count() == 100_000


def test_running_aggregates_are_independent_of_block_count(rows, blocks):
    value_col = col("value")
    aggregates = {
        "total": ordering.running_sum(value_col),
        "least": ordering.running_min(value_col),
    }
    result = ordering.with_running_aggregates(
        rows, aggregates, blocks=blocks, **ORDERING_OPTIONS
    )
    expected = [
        (name, position, *running)
        for name, values in GROUPS.items()
        for position, running in enumerate(
            zip(values, accumulate(values), accumulate(values, min))
        )
    ]
    assert_rows_equal(result, expected)


def test_running_aggregate_can_exclude_current_row(rows, blocks):
    aggregates = {"best": ordering.running_max(col("value"))}
    result = ordering.with_running_aggregates(
        rows, aggregates, blocks=blocks, include_current=False, **ORDERING_OPTIONS
    )
    expected = [
        (name, position, value, max(values[:position], default=None))
        for name, values in GROUPS.items()
        for position, value in enumerate(values)
    ]
    assert_rows_equal(result, expected)


def test_neighbours_are_found_across_blocks(rows, blocks):
    result = ordering.with_neighbours(
        rows, "value", 3, blocks=blocks, **ORDERING_OPTIONS
    )
    expected = [
        (name, i, value, values[max(i - 3, 0) : i] + values[i + 1 : i + 4])
        for name, values in GROUPS.items()
        for i, value in enumerate(values)
    ]
    assert_rows_equal(result, expected)


def test_deduplication_keeps_max_row_regardless_of_input_order(rows):
    result = ordering.deduplicate_by_key(rows.repartition(3), ["name"], ["value"])
    max_by_name = {
        name: max(zip(values, range(len(values)))) for name, values in GROUPS.items()
    }
    assert_rows_equal(
        result,
        [(name, position, value) for name, (value, position) in max_by_name.items()],
    )


def test_active_span_totals_match_brute_force_sum(spark):
    rng = Random(0)
    days = [date.min, date(1969, 12, 31), date.max, *map(day, range(70))]
    spans = [
        {"since": rng.choice(days), "until": rng.choice([*days, None]), "amount": 2**i}
        for i in range(60)
    ]

    def compute_expected_total(as_of: date) -> int:
        started_spans = [span for span in spans if span["since"] <= as_of]
        return sum(
            span["amount"]
            for span in started_spans
            if not span["until"] or as_of < span["until"]
        )

    result = sum_active_spans(
        spark.createDataFrame(pa.table({"day": days})),
        spark.createDataFrame(pa.Table.from_pylist(spans)),
        ["amount"],
    )
    assert_rows_equal(
        result, [(as_of, compute_expected_total(as_of)) for as_of in days]
    )
