"""Small input tables covering edge cases. All data, including the malformed files and requests, is synthetic."""

import csv
import datetime
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.runs import RUN_METRICS
from barloom.plans.inputs_sql import FEATURES, VALUE_COLUMNS
from barloom.sources.tables import SCHEMAS

SYMBOLS = [
    "ZYQORV",
    "zyqorv",
    " PAD ",
    "NA",
    "O'Q\\${x}",
    'A,"B"\r\nC',
    "\U0001f4c8",
    "～",
    "",
]
TRADING_DAYS = [
    day
    for n in range(250)
    if (day := datetime.date(2022, 9, 1) + datetime.timedelta(n)).weekday() < 5
]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]

MODEL_TERMS = [
    (1, 0, "intercept", -0.1),
    (3, 7, "rsi_14", -0.004),
    (3, 2, "volume", 5.0),
    (3, 4, "intercept", 0.2),
    (3, 5, "momentum_5d", -6.0),
    (3, 9, "Momentum_5d", 3.0),
    (2, 1, "daily_return", 4.0),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, skewed by heavily duplicating one symbol, one bar and one log entry."""
    rng = random.Random(seed)
    bars = _make_bars(rng)
    tables = {
        "daily_bars": bars,
        "bar_updates": _add_duplicates(
            rng, [_make_bar_update(rng, update_id) for update_id in range(260)]
        ),
        "csv_files": _files(rng, bars),
        "market_index": [
            (
                _maybe_inject_edge_case(rng, day, [None]),
                _maybe_inject_edge_case(
                    rng, rng.uniform(3900, 4100), [*MISSING_VALUES, 0.0]
                ),
            )
            for day in _add_duplicates(
                rng, rng.sample(TRADING_DAYS, len(TRADING_DAYS) - 6)
            )
        ],
        "companies": [_make_company(rng) for _ in range(14)],
        "score_requests": _add_duplicates(
            rng,
            [
                (request_id, _random_timestamp(rng), _make_request_body(rng))
                for request_id in range(300)
            ],
        ),
        "prediction_log": _add_duplicates(
            rng, [_make_log_entry(rng, entry_id) for entry_id in range(700)]
        ),
        "signal_outcomes": [
            _make_outcome(rng, outcome_id) for outcome_id in range(900)
        ],
        "model_terms": MODEL_TERMS,
        "training_runs": [_make_run(rng, run_id) for run_id in range(40)],
        "run_metrics": [_make_metric(rng) for _ in range(600)],
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    bookings = [
        (outcome_id, _random_timestamp(rng, rng.choice(TRADING_DAYS[-20:])))
        for outcome_id in rng.sample(range(950), 800)
    ]
    return shuffled | {"outcome_bookings": _add_duplicates(rng, bookings)}


def write(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_parquet_file(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: Sequence, probability: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return (
        rows + rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (len(rows) // 4)
    )


def _random_symbol(rng: random.Random) -> str:
    return SYMBOLS[0] if rng.random() < 0.3 else rng.choice([*SYMBOLS, "NOBARS"])


def _random_timestamp(
    rng: random.Random, day: datetime.date | None = None
) -> datetime.datetime:
    midnight = datetime.datetime.combine(
        day or rng.choice(TRADING_DAYS[50:]), datetime.time()
    )
    return midnight + datetime.timedelta(
        hours=rng.choice([0, 2, 12, 24, 50]), microseconds=rng.choice([0, 0, 1, 120])
    )


def _random_bar_values(
    rng: random.Random, price: float, edge_case_rate: float
) -> tuple:
    open_price, close_price = (
        round(price * rng.uniform(1.0, 1.02), 2) for _ in range(2)
    )
    high = max(open_price, close_price) + rng.randrange(-1, 40) / 100
    low = min(open_price, close_price) - rng.randrange(40) / 100
    values = [
        open_price,
        high,
        low,
        close_price,
        round(price, 4),
        100.0 * rng.randrange(1, 9000),
    ]
    dirty_values = tuple(
        _maybe_inject_edge_case(
            rng, value, [*MISSING_VALUES, 0.0, -value], edge_case_rate
        )
        for value in values
    )
    return _maybe_inject_edge_case(
        rng, dirty_values, [(None, math.nan) * 3], edge_case_rate
    )


def _make_bars(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, days in [
        *((symbol, TRADING_DAYS) for symbol in (*SYMBOLS, *SYMBOLS[:1] * 3)),
        ("SHORT", TRADING_DAYS[:54]),
    ]:
        price = rng.uniform(20, 200)
        for day in days:
            price *= rng.uniform(0.97, 1.03)
            if rng.random() > 0.03:
                key = (
                    _maybe_inject_edge_case(rng, symbol, [None], 0.01),
                    _maybe_inject_edge_case(rng, day, [None], 0.01),
                )
                rows.append((*key, *_random_bar_values(rng, price, 0.003)))
    halted_bars = [
        ("HALTED", day, 5.0, 5.0, 5.0, 5.0, 5.0, 0.0) for day in TRADING_DAYS[:70]
    ]
    return (
        rows
        + halted_bars
        + [(SYMBOLS[0], TRADING_DAYS[90], *_random_bar_values(rng, 50.0, 0))] * 150
        + [("EMPTY", TRADING_DAYS[0], *[None] * 6)]
    )


def _make_bar_update(rng: random.Random, update_id: int) -> tuple:
    symbol = _random_symbol(rng)
    day = rng.choice(
        [
            rng.choice(TRADING_DAYS),
            TRADING_DAYS[-1],
            TRADING_DAYS[-1] + datetime.timedelta(rng.randrange(9)),
        ]
    )
    return (
        update_id,
        _random_timestamp(rng, day),
        symbol,
        day,
        *_random_bar_values(rng, rng.uniform(20, 200), 0.02),
    )


def _make_company(rng: random.Random) -> tuple:
    labels = [
        rng.choice([None, "Unknown", "All", "Ärzte", "banks", 'Mills, "old"\nand new'])
        for _ in range(3)
    ]
    symbol = rng.choice([*SYMBOLS, None])
    return (
        symbol,
        *labels,
        *(
            _maybe_inject_edge_case(
                rng, rng.uniform(1, 9), [*MISSING_VALUES, -1.0], 0.3
            )
            for _ in range(3)
        ),
    )


def _files(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    bar_header = [
        "Symbol",
        "Date",
        "Open",
        "High",
        "Low",
        "Close",
        "Adj Close",
        "Volume",
    ]
    company_header = [
        "Symbol",
        "Shortname",
        "Sector",
        "Industry",
        "Currentprice",
        "Marketcap",
        "Weight",
    ]
    files = [
        ("bars", _render_csv(rng, bar_header, bars[start : start + 400]))
        for start in range(0, len(bars), 400)
    ]
    files += [
        files[0],
        ("bars", _render_csv(rng, bar_header, [])),
        ("bars", ""),
        ("bars", _render_csv(rng, bar_header[:4], [bar[:4] for bar in bars[:3]])),
        (
            "index",
            _render_csv(
                rng,
                ["Date", "S&P500"],
                [(rng.choice([None, *TRADING_DAYS]), 4000.5)] * 50 + [(None, None)],
            ),
        ),
        (
            "index",
            _render_csv(
                rng,
                ["Date", "S&P500"],
                [(day, rng.uniform(3900, 4100)) for day in TRADING_DAYS],
            ),
        ),
        (
            "companies",
            _render_csv(rng, company_header, [_make_company(rng) for _ in range(12)]),
        ),
        (
            "companies",
            _render_csv(
                rng, company_header[:3], [_make_company(rng)[:3] for _ in range(5)]
            ),
        ),
    ]
    return [
        (file_id, kind, _random_timestamp(rng), content)
        for file_id, (kind, content) in enumerate(files)
    ]


def _render_csv(rng: random.Random, header: list[str], rows: list[tuple]) -> str:
    edge_case_cells = [
        "NA",
        "null",
        "1,000",
        " 7e1 ",
        "1f",
        "2023-02-30",
        "2023-2-3",
        "1e999",
        ".5",
    ]
    column_order = rng.sample(range(len(header) + 1), len(header) + 1)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow([[*header, "Note"][i] for i in column_order])
    for row in rows:
        cells = [
            _maybe_inject_edge_case(
                rng, [*row, 'see "x",\ny'][i], edge_case_cells, 0.002
            )
            for i in column_order
        ]
        writer.writerows(
            _maybe_inject_edge_case(
                rng, [cells], [[cells[:-2]], [[*cells, "surplus"]], [[], cells]], 0.006
            )
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue()


def _random_features(rng: random.Random) -> dict[str, float]:
    return {
        name: round(rng.gauss(50, 9) if name == "rsi_14" else rng.gauss(0, 0.05), 3)
        for name in FEATURES
    }


def _make_request_body(rng: random.Random) -> str | None:
    fields = {
        "symbol": _random_symbol(rng),
        **dict(
            zip(VALUE_COLUMNS, _random_bar_values(rng, rng.uniform(20, 200), 0.005))
        ),
    }
    fields |= dict(
        rng.sample(
            list(_random_features(rng).items()), rng.choice([0, 4, len(FEATURES)])
        )
    )
    edge_cases = [None, True, 0, "", " 1.5e0 ", "1,5", "NaN", [1], {"open": 1}]
    body = json.dumps(
        {
            name: _maybe_inject_edge_case(rng, value, edge_cases, 0.02)
            for name, value in fields.items()
        }
    )
    duplicate_key_bodies = [
        body[:-1] + f", {field}}}"
        for field in ('"symbol": 1', '"open": "2"', '"rsi_14": null', '"OPEN": "x"')
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "{}",
        body[:-9],
        body.replace('"', "'"),
        f"[{body}]",
        f"{body}]",
        f"{body},{body}",
    ]
    return _maybe_inject_edge_case(
        rng, body, [*duplicate_key_bodies, *malformed_bodies, f"\n {body}\n"], 0.2
    )


def _make_log_entry(rng: random.Random, entry_id: int) -> tuple:
    timestamp = _random_timestamp(
        rng, _maybe_inject_edge_case(rng, None, TRADING_DAYS[-1:], 0.3)
    )
    features = _random_features(rng) | {"sma_5d": 3.0, "sma_10d": None}
    features["sma_21d" if timestamp.month == TRADING_DAYS[-1].month else "sma_50d"] = (
        None
    )
    values = [
        _maybe_inject_edge_case(rng, value, MISSING_VALUES)
        for value in features.values()
    ]
    return (
        entry_id,
        timestamp,
        _random_symbol(rng),
        rng.randrange(2),
        _maybe_inject_edge_case(rng, rng.uniform(0.5, 1), MISSING_VALUES[1:]),
        *values,
    )


def _make_outcome(rng: random.Random, outcome_id: int) -> tuple:
    model = rng.choices(
        ["forest", "Forest", "always_hold", "pending", "one_class"], [10, 5, 3, 1, 1]
    )[0]
    score = _maybe_inject_edge_case(
        rng, round(rng.random(), 2), [*MISSING_VALUES, -0.5, 1.5, 0.0, 1.0], 0.1
    )
    prediction = rng.randrange(2)
    actual = _maybe_inject_edge_case(
        rng, prediction if rng.random() < 0.6 else 1 - prediction, [None], 0.1
    )
    prediction, score = (0, None) if model == "always_hold" else (prediction, score)
    actual = {"pending": None, "one_class": 1}.get(model, actual)
    realized_return = _maybe_inject_edge_case(
        rng, rng.gauss(0, 0.02), [*MISSING_VALUES, -1.0, -2.0]
    )
    return (
        outcome_id,
        model,
        _random_symbol(rng),
        rng.choice(TRADING_DAYS[70:]),
        prediction,
        score,
        actual,
        realized_return,
    )


def _make_run(rng: random.Random, run_id: int) -> tuple:
    sizes = _maybe_inject_edge_case(rng, (23, 700, 100, 200), [(None,) * 4], 0.2)
    status = _maybe_inject_edge_case(rng, "finished", ["failed", "Finished"], 0.2)
    return (
        run_id,
        rng.choice([0, rng.randrange(12)]),
        "trial",
        "forest",
        _random_timestamp(rng, TRADING_DAYS[0]),
        status,
        *sizes,
    )


def _make_metric(rng: random.Random) -> tuple:
    name = rng.choice(["val_f1", rng.choice([*RUN_METRICS, "VAL_F1"])])
    return (
        rng.randrange(3, 44),
        name,
        _maybe_inject_edge_case(rng, rng.randrange(5) / 4, MISSING_VALUES, 0.2),
        _random_timestamp(rng, TRADING_DAYS[0]),
    )
