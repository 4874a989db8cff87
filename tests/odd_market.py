"""Generate small datasets that cover edge cases. All values, including the corrupt messages, are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, from_epoch_ms
from tickwatch.defaults import DAY_MS, HOUR_MS, MINUTE_MS
from tickwatch.functions.clock import midnight_ms
from tickwatch.sources.dataset import TABLE_SCHEMAS

SKEWED_CODE = "ZQVX"
EDGE_CASE_CODES = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "NULL",
    "Ñ📉",
    "\uffee",
    "T\tAB",
    'Q"\\n\r\nL',
    "B/C.D^",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
CORRUPT_MESSAGES = [
    None,
    "",
    "ping",
    "[]",
    "null",
    "{}",
    "12",
    '{"ticker": "AAA.NB", "quote_ti',
    "{'code': 'A'}",
]


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named table from row tuples to a Parquet file in the data directory."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def write_empty_market(data_dir: Path) -> str:
    """Write every table without rows."""
    return write_tables(data_dir, **dict.fromkeys(TABLE_SCHEMAS, ()))


def write_edge_case_market(data_dir: Path, seed: int = 0) -> str:
    """Write every table with edge-case rows in random order."""
    generator = _MarketGenerator(seed)
    stock_quotes = generator.stock_quotes()
    forex_quotes = generator.forex_quotes()
    tables = {
        "stock_quotes": stock_quotes,
        "forex_quotes": forex_quotes,
        "stock_messages": generator.messages(stock_quotes, "stock_quotes", "ticker"),
        "forex_messages": generator.messages(forex_quotes, "forex_quotes", "code"),
        "stock_prices": generator.prices(),
        "forex_prices": [
            (from_epoch_ms(time), generator.dirty(code, [None]), *rest)
            for time, code, *rest in generator.prices()
        ],
        "stock_anomalies": generator.anomalies(),
        "stock_distributions": generator.stock_baselines(),
        "forex_distributions": [
            (from_epoch_ms(0), code, *generator.baseline())
            for code in generator.codes[:-3]
        ],
        "companies": generator.companies(),
        "listing_lines": generator.listing(),
        "forex_channels": list(
            enumerate(
                ["x:pair:ZQVX", "x:pair:AAA", "y:AAA", "aaa", "x:", "x:pair:SILENT"], 5
            )
        ),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return write_tables(data_dir, **tables)


class _MarketGenerator(random.Random):
    codes = (SKEWED_CODE, *EDGE_CASE_CODES, "FLAT", "FEW", "JUST", "UNKNOWN")

    def dirty(
        self,
        value: object,
        replacements: Sequence = NON_FINITE_VALUES,
        probability: float = 0.04,
    ) -> object:
        return self.choice(replacements) if self.random() < probability else value

    def code(self) -> str:
        return (
            SKEWED_CODE
            if self.random() < 1 / 3
            else self.choice([*EDGE_CASE_CODES, "UNKNOWN"])
        )

    def moment(self, days: Sequence[str]) -> int:
        """Sample a timestamp from a five-second grid around a few anchors, so ties and exact gaps are common."""
        anchor = midnight_ms(self.choice(days)) + self.choice(
            [0, 10 * HOUR_MS, 11 * HOUR_MS]
        )
        return anchor + 5000 * self.randint(-14, 14) + self.choice([0, 0, 0, 0, 1, -1])

    def change(self) -> float:
        return self.dirty(
            self.gauss(0, 0.1) / max(self.random(), 0.02),
            [0.0, 0.0, 0.0, 1e-14, -100.0, 900.0],
        )

    def baseline(self) -> tuple:
        return self.dirty(self.gauss(0, 0.02)), self.dirty(
            self.uniform(0.05, 0.1), [*NON_FINITE_VALUES, 0.0, -0.1], 0.2
        )

    def prices(self) -> list[tuple]:
        days = ["2024-03-04", "2024-03-10", "2024-03-11", "2024-03-17", "2024-03-18"]
        changes = [(self.code(), self.dirty(self.change())) for _ in range(2500)]
        changes += [("FLAT", 0.1)] * 90
        changes += [
            (code, self.change())
            for code, n in (("FEW", 29), ("JUST", 30))
            for _ in range(n)
        ]
        rows = []
        for code, change in changes:
            bid = self.dirty(self.uniform(99, 101), [0.0, -5.0])
            ask = bid + self.choice([0.02, 0.02, 0.05, 0.0, -0.01])
            values = (
                bid,
                ask,
                (bid + ask) / 2,
                ask - bid,
                self.choice([100.0, 100.0, 0.0]),
            )
            rows.append(
                (
                    self.moment(days),
                    code,
                    *(self.dirty(v, [*NON_FINITE_VALUES, 7.0]) for v in values),
                    change,
                )
            )
        spike_row = (
            midnight_ms("2024-03-11") + 10 * HOUR_MS,
            SKEWED_CODE,
            99.0,
            101.0,
            100.0,
            2.0,
            80.0,
            25.0,
        )
        flat_series_spike_row = (midnight_ms("2024-03-19"), "FLAT", *spike_row[2:])
        return [
            *rows,
            *self.sample(rows[:2500], 100),
            *[spike_row] * 400,
            flat_series_spike_row,
        ]

    def stock_baselines(self) -> list[tuple]:
        timestamps = [
            midnight_ms(day) // 1000
            for day in ("2024-03-10", "2024-03-10", "2024-03-11", "2024-03-17")
        ]
        rows = [
            (timestamp, code, *self.baseline())
            for code in self.codes[:-1]
            for timestamp in timestamps
        ]
        latest = [
            (1711173600, SKEWED_CODE, 0.01, 0.08),
            (1711173601, "AAA", 1.0, 0.1),
            (1711173000, "aaa", 0.0, 0.0),
        ]
        return [*rows, *rows[:9], *latest, (1, "IDLE", 0.0, 1.0)]

    def anomalies(self) -> list[tuple]:
        days = ["2024-01-26", "2024-01-29", "2024-02-05", "2024-02-06"]
        extra_codes = [f"C{number:02}" for number in range(40)]
        events = [
            (self.moment(days), self.code(), self.dirty(self.change()))
            for _ in range(900)
        ]
        events += [
            (self.moment(days), self.choice(extra_codes), self.change())
            for _ in range(150)
        ]
        for minute in range(3):
            crash_ms = midnight_ms("2024-02-01") + 15 * HOUR_MS + minute * MINUTE_MS
            events += [
                (crash_ms, code, -self.uniform(1, 2))
                for code in self.sample(extra_codes, 22)
            ]
        rows = [
            (
                *event,
                self.dirty(
                    self.uniform(2, 12), [*NON_FINITE_VALUES, 3.0, 4.0, 10.0, -0.5], 0.2
                ),
            )
            for event in events
        ]
        return [
            *rows,
            *self.sample(rows, 60),
            *[(midnight_ms("2024-02-06") + 1, SKEWED_CODE, 1.5, 6.5)] * 300,
        ]

    def receipts(self, count: int) -> list[tuple]:
        """Generate (seq, arrived_at, quote time) tuples, about half in one burst; seq is not in arrival order."""
        rows = []
        for seq in self.sample(range(-50, 3 * count), count):
            burst_ms = midnight_ms("2024-04-02") + 10 * HOUR_MS + self.randrange(10_000)
            arrival_ms = self.choice(
                [burst_ms, self.moment(["2024-04-01", "2024-04-02", "2024-04-04"])]
            )
            delay_ms = self.dirty(
                self.choice([0, 1000]),
                [10_000, 10_001, 30_000, 600_000, 600_001, -20_000],
                0.2,
            )
            arrived_at = from_epoch_ms(arrival_ms) + dt.timedelta(
                microseconds=self.choice([0, 0, 250])
            )
            rows.append((seq, arrived_at, arrival_ms - delay_ms))
        return rows

    def sides(self, base_price: float) -> tuple:
        bid = base_price * (1 + self.gauss(0, 0.002))
        return self.dirty(
            (self.dirty(bid), self.dirty(bid * self.choice([1.0002, 1.0002, 0.9999]))),
            [(0.0, 0.0)],
        )

    def stock_quotes(self) -> list[tuple]:
        rows = []
        for seq, arrived_at, time in self.receipts(3000):
            ticker = self.dirty(
                f"{self.code()}.NB", [None, "AB", "AAA.XY", "ZQVX📉📉📉"]
            )
            note = self.dirty(None, ['a "b" \\ \n 停止 📉'])
            sizes = (self.dirty(100, [None]), 200)
            quote_time = self.dirty(time, [None, time // 1000])
            rows.append(
                (
                    seq,
                    arrived_at,
                    ticker,
                    quote_time,
                    *self.sides(1e6),
                    *sizes,
                    "k",
                    note,
                )
            )
        return rows

    def forex_quotes(self) -> list[tuple]:
        rows = []
        for seq, arrived_at, time in self.receipts(1500):
            zone = dt.timezone(dt.timedelta(minutes=self.choice([0, 0, 330, -240])))
            precision = self.choice(["seconds", "milliseconds", "microseconds"])
            text = (
                (from_epoch_ms(time) + dt.timedelta(microseconds=999))
                .astimezone(zone)
                .isoformat(timespec=precision)
            )
            invalid_times = [
                None,
                "",
                text[:10],
                text[:19],
                "2024-02-30T10:00:00Z",
                "2024-04-01T24:00:00Z",
                text + "\n",
            ]
            time_text = self.dirty(text.replace("+00:00", "Z"), invalid_times, 0.1)
            rows.append(
                (
                    seq,
                    arrived_at,
                    time_text,
                    self.dirty(self.code(), [None]),
                    *self.sides(1.25),
                )
            )
        return rows

    def messages(self, quotes: list[tuple], table: str, key_column: str) -> list[tuple]:
        rows = []
        for seq, arrived_at, *values in quotes:
            quote = dict(zip(TABLE_SCHEMAS[table].names[2:], values, strict=True))
            fields = {
                name: self.dirty(
                    value,
                    [
                        str(value),
                        str(value),
                        True,
                        [1],
                        {name: value},
                        "1,5",
                        "1d",
                        12.75,
                    ],
                    0.02,
                )
                for name, value in quote.items()
                if self.random() > 0.01
            }
            payload = json.dumps(
                fields, ensure_ascii=self.random() < 0.5, indent=self.dirty(None, [1])
            )
            rows.append(
                (
                    seq,
                    arrived_at,
                    quote[key_column],
                    self.dirty(
                        payload, [*CORRUPT_MESSAGES, payload + "}", f"[{payload}]"]
                    ),
                )
            )
        for index, (_, arrived_at, *content) in enumerate(
            self.choices(rows[:100], k=300)
        ):
            redelivery_delay_ms = self.choice(
                [
                    0,
                    1,
                    9 * MINUTE_MS,
                    10 * MINUTE_MS,
                    10 * MINUTE_MS + 1,
                    19 * MINUTE_MS,
                    DAY_MS,
                ]
            )
            rows.append(
                (
                    10**6 + index,
                    arrived_at + dt.timedelta(milliseconds=redelivery_delay_ms),
                    *content,
                )
            )
        return rows

    def companies(self) -> list[tuple]:
        symbols = [
            *self.codes[:-1],
            *EDGE_CASE_CODES,
            None,
            *(f"C{number:02}" for number in range(30)),
        ]
        attributes = (
            ["Ab", "Äb", None],
            ["Ore", None],
            ["Mining", "mining", "n/a", "", None],
        )
        rows = [(symbol, *map(self.choice, attributes)) for symbol in symbols]
        return [
            *rows,
            ("SAME", "Same, Inc.", None, "Mining"),
            (None, None, None, "Orphans"),
        ]

    def listing(self) -> list[tuple]:
        lines = [
            "Symbol,Name,Sector,Industry",
            "",
            "NULL,First,n/a,NULL",
            'ZQVX,"Zed ""Q"", Inc.",Ore,Mining',
            "AAA,Too,Few",
            "AAA,Too,Many,Fields,Here",
            ",No symbol,Ore,Mining",
            '"",No symbol,Ore,Mining',
            '"AAA ", Padded ,"",',
            "Ñ📉,Größe AG,Ore,Mining",
            'SAME,"Same, Inc.",,Mining',
            "#NEW,Back\\slash,Ore,Mining",
            "aaa,Early,Ore,Mining",
            "aaa,Late,,",
        ]
        return [(7 + 3 * index, line) for index, line in enumerate(lines)]
