"""Copies of the smallest tables with extra dirty data and heavy skew. All defects are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketflow.operators.blocks import BLOCK_ROWS_SETTING
from marketflow.sources.tables import SCHEMAS

# Tiny blocks, and a time zone with a half-hour UTC offset and daylight saving time.
EDGE_CASE_SETTINGS = {
    BLOCK_ROWS_SETTING: "11",
    "spark.sql.session.timeZone": "Australia/Adelaide",
}

_NULLABLE_COLUMNS = {
    "daily_bars": ["symbol", "trade_date", "open_price", "close_price", "volume"],
    "ticks": ["symbol", "ts", "price", "quantity"],
    "trade_signals": ["action_code", "quoted_price"],
    "agent_actions": ["action_code"],
    "forecast_log": ["scaled_prediction"],
    "replay_memory": ["state_vec", "action_code", "reward", "next_state_vec"],
    "profit_entries": ["symbol", "report_date", "profit_dqn", "profit_baseline"],
    "events": ["ts", "value"],
}
_EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]

_EDGE_CASE_FILES = {
    "_hidden.csv": "Date,Close,Symbol\n2024-01-02,1.5,HID",
    ".csv": "Date,Close\r\n2024-01-03,2\r\n\r\n",
    "a+b 100%25 [x]*: é/终.csv": '"Symbol","Date","Close"\n"A ""B"", C","2024-01-04"," -3e0 "\n,,\n',
    "upper.CSV": "Date,Close\n2024-01-05,4\n",
    "overflow.csv": "Date,Close,Volume\n2024-01-06,1e999,1234567890123456789\n2024-01-07,.5, +7 \n2024-01-08,12d,1.0\n",
    "repeats.csv": "Symbol,Date,Close\n" + "SAME,2024-01-09,9\n" * 300,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write a shuffled copy of every table with injected invalid values and skew."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = list(
            {row[table.column_names[0]]: row for row in table.to_pylist()}.values()
        )
        for column in _NULLABLE_COLUMNS.get(name, []):
            for row in rng.sample(rows, len(rows) // 40):
                row[column] = (
                    rng.choice(_EDGE_CASE_DOUBLES)
                    if table[column].type == pa.float64()
                    else None
                )
        rows += _SKEW_FUNCTIONS.get(name, lambda *_: [])(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _skew_feed(rows: list[dict], chance: random.Random) -> list[dict]:
    """Inject a hot (symbol, timestamp) key and borderline-late or very early arrivals; return duplicates to append."""
    burst_ts = datetime(2024, 1, 8, 12)
    for row in chance.sample(rows, len(rows) // 5):
        row.update(
            symbol="ZQXHV.X0",
            ts=burst_ts,
            received_at=burst_ts + timedelta(seconds=chance.uniform(0, 700)),
        )
    delays = [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
        timedelta(days=-4),
    ]
    for row in chance.sample(rows, len(rows) // 20):
        row["received_at"] = (row["ts"] or burst_ts) + chance.choice(delays)
    return chance.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * (
        len(rows) // 3
    )


def _skew_bars(rows: list[dict], chance: random.Random) -> list[dict]:
    """Return extra bars: many reloads of one date under an empty-string symbol, and a constant-price series."""
    template_row = next(row for row in rows if None not in row.values())
    reloads = [
        ("", date(2023, 5, 2), round(chance.uniform(9, 11), 2)) for _ in range(450)
    ]
    constant_prices = [
        ("FLAT", date(2022, 1, 1) + timedelta(days=day), 0.1) for day in range(450)
    ]
    return [
        template_row
        | {
            "bar_id": 10**9 + i,
            "symbol": symbol,
            "trade_date": day,
            "close_price": close,
        }
        for i, (symbol, day, close) in enumerate(reloads + constant_prices)
    ]


def _skew_log(rows: list[dict], chance: random.Random) -> list[dict]:
    """Assign the same ``bar_id`` to a third of the log rows, in place."""
    hot_bar_id = rows[len(rows) // 2]["bar_id"]
    for row in chance.sample(rows, len(rows) // 3):
        row["bar_id"] = hot_bar_id
    return []


def _skew_replay_memory(rows: list[dict], chance: random.Random) -> list[dict]:
    """Give some episodes multiple terminal steps, and return duplicate transitions with a different reward."""
    for row in chance.sample(rows, 8):
        row["is_done"] = True
    return [
        row | {"transition_id": 10**9 + i, "reward": 1.25}
        for i, row in enumerate(chance.sample(rows, 30))
    ]


def _add_edge_case_files(rows: list[dict], _: random.Random) -> list[dict]:
    return [
        rows[0] | {"file_name": name, "csv_text": text}
        for name, text in _EDGE_CASE_FILES.items()
    ]


_SKEW_FUNCTIONS = {
    "ticks": _skew_feed,
    "trade_signals": _skew_feed,
    "daily_bars": _skew_bars,
    "agent_actions": _skew_log,
    "forecast_log": _skew_log,
    "replay_memory": _skew_replay_memory,
    "market_files": _add_edge_case_files,
    "events": lambda rows, _: [rows[len(rows) * 3 // 4]] * (len(rows) // 10),
}
