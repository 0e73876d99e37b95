"""A small edge-case dataset. All of it, including the corrupt text, is synthetic test data.

Values are drawn from short lists, so ties and boundary values are common. The data is skewed: one
symbol accounts for a third of the rows.
"""

import json
from datetime import timedelta
from random import Random

from tests.builders import (
    INF,
    NAN,
    MARKET_OPEN,
    make_avro_container,
    encode_avro_tick,
    make_bar,
    make_message,
    make_profile,
    make_pull,
    make_raw_bar,
    tick,
    utc_datetime,
    make_company_version,
)

# The last two symbols sort in opposite orders in UTF-8 and UTF-16.
DISTINCT_SYMBOLS = ["HOT", "ZZIDX", "a", "A", "A ", "B/C.D", "", "Ａ", "\U0001f4c8"]
SKEWED_SYMBOLS = ["HOT"] * 3 + DISTINCT_SYMBOLS
SECTORS = ["Energy", "energy", "Real Estate", "A|B", "", None]

_HOUR_MS = 3_600_000
_YEAR_1_MS = -62_135_596_800_000
_YEAR_9999_MS = 253_402_300_799_999
_NUMERIC_STRINGS = ["10", "10.0", "11.5", " 12 ", "1.25e1", "+9.", "22"] * 3
_NUMERIC_STRINGS += ["0", "-3", "NaN", "Infinity", "1,000", "1e999", "12d", "", None]


def generate_datasets(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "watchlist": [
            {"symbol": symbol, "exchange": rng.choice(["HOME", None])}
            for symbol in DISTINCT_SYMBOLS[:-1]
        ],
        "vendor_history": _with_duplicates(
            [_random_price_pull(rng, i) for i in range(30)]
        ),
        "vendor_profiles": _with_duplicates(
            [_random_profile_pull(rng, i) for i in range(40)]
        ),
        "tick_messages": [_random_message(rng, i) for i in range(50)],
        "bronze_ticks": generate_ticks(seed),
        "bronze_ohlcv": _with_duplicates([_random_raw_bar(rng) for _ in range(400)]),
        "bronze_files": [_random_price_file(rng, i) for i in range(60)],
        "bronze_company": _with_duplicates(
            [_random_profile(rng, i) for i in range(90)]
        ),
        "ohlcv_history": _random_history(rng),
        "company_dim": _with_duplicates(
            [_random_company_version(rng) for _ in range(60)]
        ),
        "dq_history": _with_duplicates(
            [_random_check_result(rng, i) for i in range(150)]
        ),
        "bronze_tick_files": [_random_tick_file(rng, i) for i in range(20)],
    }


def generate_ticks(seed: int = 0, count: int = 900) -> list[dict]:
    """Generate Bronze ticks in arrival order for a trading session that runs past midnight."""
    rng = Random(seed)
    rows = []
    clock_ms = 7 * _HOUR_MS
    for arrival_id in range(0, 3 * count, 3):
        clock_ms += rng.choice(
            [0, 0, 0, 1, 1, 200, 500, 1000] * 4 + [60_000, 300_000, 300_001]
        )
        delay_ms = rng.choice(
            [0] * 30 + [-2 * _HOUR_MS, 1000, 300_000, _HOUR_MS, _HOUR_MS + 1]
        )
        bid = rng.choice([99.0, 99.5, 100.0, 100.5] * 3 + [0.0, NAN, INF, None])
        new_tick = tick(
            arrival_id,
            clock_ms - delay_ms,
            rng.choice(
                [99.5, 100.0, 100.5] * 6 + [105.0, 110.0, 50.005, 0.0, -1.0, NAN, INF]
            ),
            symbol=rng.choice(SKEWED_SYMBOLS),
            bid=bid,
            ask=bid and bid + rng.choice([0.5, 0.5, 0.0, -0.5]),
            volume=rng.choice([1, 100, 100, 2**33, 0, -5, None]),
            exchange=rng.choice(["X", "X", "Y", "x", "UNKNOWN", None]),
            trade_condition=rng.choice(
                ["REGULAR"] * 5 + ["PRE_MARKET", "regular", None]
            ),
        )
        fields = rng.choice(rows[-60:]) if rows and rng.random() < 0.2 else new_tick
        landed_at = MARKET_OPEN + timedelta(milliseconds=clock_ms)
        rows.append(fields | {"arrival_id": arrival_id, "landed_at": landed_at})
    extreme_timestamp_rows = [
        rows[-1] | {"arrival_id": arrival_id, "event_timestamp": millis, "price": 1.0}
        for arrival_id, millis in enumerate(
            [-1, _YEAR_1_MS, _YEAR_9999_MS], start=3 * count
        )
    ]
    return rows + extreme_timestamp_rows


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::7]


def _random_price_pull(rng: Random, pull_id: int) -> dict:
    header = rng.choice(
        ["Date,Open,High,Low,Close,Volume", "CLOSE,date,Stock Splits,close"]
    )
    dates = [
        "2025-02-17",
        "2025-02-18 00:00:00-05:00",
        "2025-02-19",
        "2024-02-19",
        "2025-02-30",
    ]

    def make_csv_line() -> str:
        cells = [
            rng.choice(dates if name == "date" else ["1.5", "2", "", "n/a"])
            for name in header.lower().split(",")
        ]
        return ",".join(cells[: rng.choice([0, 2, 6, 6, 6])])

    return make_pull(
        pull_id,
        rng.choice(SKEWED_SYMBOLS),
        pulled_at=utc_datetime(2025, 2, rng.choice([18, 19, 20]), 1),
        error_text=rng.choice([None, None, None, "timed out"]),
        body=rng.choice(
            ["\n".join([header, make_csv_line(), make_csv_line(), make_csv_line()])] * 5
            + [header, "", None]
        ),
    )


def _random_profile_pull(rng: Random, pull_id: int) -> dict:
    values = [
        'say "hi"\\',
        "Société",
        "",
        "12",
        12,
        2**40,
        1.5,
        True,
        None,
        [1],
        {"sector": "x"},
    ]
    fields = [
        "shortName",
        "sector",
        "Sector",
        "marketCap",
        "ipoYear",
        "trailingPegRatio",
    ]
    info = json.dumps({name: rng.choice(values) for name in rng.sample(fields, 4)})
    return make_pull(
        pull_id,
        rng.choice(SKEWED_SYMBOLS),
        pulled_at=utc_datetime(2025, 2, rng.choice([18, 19]), 1),
        error_text=rng.choice([None] * 5 + [""]),
        info=rng.choice(
            [info] * 8 + [info[:-1], f"{info} x", f"[{info}]", "{}", "", None]
        ),
    )


def _random_message(rng: Random, index: int) -> dict:
    value = encode_avro_tick(
        tick(0, index * 600_000, symbol=rng.choice(SKEWED_SYMBOLS))
    )
    corrupt_value = rng.choice([value[:-2], b"", b"\xff" * 40, None])
    return make_message(
        2 * index, rng.choice([value, value, corrupt_value]), topic_partition=index % 2
    )


def _random_tick_file(rng: Random, index: int) -> dict:
    datum = encode_avro_tick(
        tick(0, index * 600_000, symbol=rng.choice(SKEWED_SYMBOLS))
    )
    body = make_avro_container([[datum, datum]])
    return {
        "object_key": f"bronze/ticks/{index}{rng.choice(['.avro'] * 5 + ['.avro.tmp'])}",
        "modified_at": MARKET_OPEN,
        "body": rng.choice([body] * 5 + [body[:-1], b"", None]),
    }


def _random_raw_bar(rng: Random) -> dict:
    dates = [
        "2024-10-01",
        "2024-10-02T23:00:00-05:00",
        "2024-11-29 00:00:00",
        "2025-01-31",
    ] * 3
    timestamps = [
        "2024-10-03T00:00:00",
        "2024-12-01T00:00:00Z",
        "2024-11-30T19:00:00.000001-05:00",
    ]
    timestamps += ["2025-01-01T00:00:00", "2025-02-01T12:00:00.5"]
    return make_raw_bar(
        symbol=rng.choice([*SKEWED_SYMBOLS, None]),
        date=rng.choice([*dates, "2024-02-30", "1/2/2024", None]),
        ingested_at=rng.choice([*timestamps, *timestamps, "unknown", None]),
        **{
            name: rng.choice(_NUMERIC_STRINGS)
            for name in ("open", "high", "low", "close", "volume")
        },
    )


def _random_price_file(rng: Random, index: int) -> dict:
    values = [10, 10.75, "11", 1e30, -1, "n/a", None, NAN, {"raw": 1}]
    record = {
        name: rng.choice(values) for name in ("open", "close", "volume", "dividends")
    }
    record |= {
        "symbol": rng.choice([*SKEWED_SYMBOLS, 7]),
        "date": rng.choice(["2025-02-03", "2024-10-01T00:00:00", "soon"]),
    }
    body = json.dumps(record, indent=2)
    return {
        "object_key": f"bronze/ohlcv/{index}.json{rng.choice([''] * 9 + ['.tmp'])}",
        "modified_at": utc_datetime(2025, 2, rng.choice([4, 5])),
        "body": rng.choice([body] * 12 + [body[:-3], body + body, "", None]),
    }


def _random_profile(rng: Random, index: int) -> dict:
    row = make_profile(
        rng.choice(SKEWED_SYMBOLS),
        rng.choice([300, 307, 314, 321, 399]),
        shortName=rng.choice(["Acme"] * 4 + [None]),
        sector=rng.choice(SECTORS),
        city=rng.choice(["Oslo", "", None]),
        marketCap=rng.choice([1, 2**40, None]),
        ingested_at=f"2025-01-0{rng.choice('123')}T00:00:00.{index:06d}",
    )
    return row | rng.choice([{}] * 9 + [{"snapshot_date": "2025-13-01"}])


def _random_history(rng: Random) -> list[dict]:
    market_returns = {
        day_offset: rng.gauss(0, 0.02)
        for day_offset in range(-120, 285)
        if day_offset % 7
    }
    rows = [
        make_bar("ONCE", 5, 1.0),
        *(make_bar("FLAT", day_offset, 2.5) for day_offset in market_returns),
    ]
    for noise_scale, symbol in enumerate(DISTINCT_SYMBOLS, start=1):
        close = 50.0
        for day_offset, market_return in market_returns.items():
            close = round(
                close * (1 + market_return + rng.gauss(0, 0.003 * noise_scale)), 2
            )
            overrides = {
                "close": rng.choice([close] * 150 + [NAN, INF, 0.0]),
                "high": rng.choice([close + 1] * 300 + [close - 1, NAN, None]),
                "open": rng.choice([close] * 300 + [-1.0, None]),
                "volume": rng.choice([0, 1, 100, 2**33, None]),
                "ingested_at": rng.choice(
                    [utc_datetime(2024, 10, 3), utc_datetime(2025, 1, 1), None]
                ),
            }
            if rng.random() > 0.02:
                rows.append(
                    make_bar(symbol, day_offset, close)
                    | (overrides if day_offset > 0 else {})
                )
    return rows


def _random_company_version(rng: Random) -> dict:
    bounds = [-150, 0, 30, 31, 100, 200, 399]
    row = make_company_version(
        rng.choice([*SKEWED_SYMBOLS[:-1], "GONE"]),
        rng.choice(bounds),
        rng.choice([*bounds[2:], None, None]),
        short_name="Acme",
        sector=rng.choice(SECTORS),
        market_cap=rng.choice([1, 2, None]),
        business_summary=rng.choice(["Drills for oil.", "", None]),
    )
    invalid_overrides = [
        {"is_current": not row["is_current"]},
        {"record_hash": "stale"},
    ]
    return row | rng.choice([{}] * 8 + invalid_overrides)


def _random_check_result(rng: Random, index: int) -> dict:
    return {
        "check_name": rng.choice(["range", "range", "freshness"]),
        "table_name": "silver.ohlcv",
        "status": rng.choice(["PASS", "FAIL", "FAIL", "pass"]),
        "rows_affected": rng.choice([0, 3, None]),
        "run_timestamp": utc_datetime(2024, 1, 1)
        + timedelta(days=rng.randrange(40), seconds=index),
    }
