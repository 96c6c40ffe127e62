"""Generate small random test tables with a high proportion of edge cases.

The data includes nulls, NaN, infinities, zeros, ties, exact duplicates, names that differ only in
case or Unicode normalization, timestamps before 1970 or on a DST transition, and orphaned rows.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.helpers import at, to_epoch_seconds

MARKETS = [
    ("north", "AAA", "ZZZ"),
    ("North", "AAA", "ZZZ"),
    ("s\u00fcd", "AAA", "ZZZ"),
    ("su\u0308d", "AAA", "ZZZ"),
    ("north", "AAA ", "YYY"),
    ("", "B'B", "YYY"),
]
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5)


class EdgeCaseGenerator:
    """Generate all tables except the raw JSON ones from a single seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "ticks": self.with_copies(self.ticks()),
            "candles": self.with_copies(self.candles()),
            "datasets": self.datasets(),
            "runs": self.runs(),
            "advice_log": self.with_copies(self.advice_log()),
            "advice_calls": self.with_copies(self.calls()),
            **self.archive(),
        }

    def pick(self, *options):
        return self.random.choice(options)

    def spoil(self, value, edge_cases=EDGE_CASE_NUMBERS, chance=0.03):
        return self.pick(*edge_cases) if self.random.random() < chance else value

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 30
        return self.random.sample(rows, len(rows))

    def walk(
        self, ts: datetime, count: int, *steps: timedelta
    ) -> list[tuple[datetime, float]]:
        points, price = [], 100.0
        for _ in range(count):
            points.append((ts, price))
            ts += self.pick(*steps)
            price = round(
                price * self.pick(1, *[math.exp(self.random.gauss(0, 0.03))] * 5), 2
            )
        return points

    def ticks(self) -> list[tuple]:
        step_seconds = (0, 0, 1e-6, 0.25, 7, 7, 40, 40, 300, 900, 3600, 3600.000001)
        delays = (0, 0, 0, 1, 1, 30, 599, 600, 600.000001, -1e-6, 20_000)
        rows = []
        for market, count in zip(MARKETS, (400, 150, 60, 12, 4, 1)):
            steps = [timedelta(seconds=step) for step in step_seconds]
            for ts, price in self.walk(at(hours=-3), count, *steps):
                price = self.spoil(self.spoil(price), (price * 10, price / 10))
                received_at = ts + timedelta(seconds=self.pick(*delays))
                rows.append(
                    (
                        *market,
                        ts,
                        price,
                        self.spoil(self.pick(0.25, 1.0, 3.5)),
                        received_at,
                    )
                )
        ids = self.random.sample(range(-500, 5_000), len(rows))
        return [(tick_id, *row) for tick_id, row in zip(ids, rows)]

    def candles(self) -> list[tuple]:
        steps = [
            timedelta(minutes=m) for m in (1, 1, 1, 1, 2, 14, 60, 61, 300, 1440, 1500)
        ]
        series_starts = (
            at(days=-20),
            at(100),
            datetime(1969, 12, 28),
            at(0),
            at(days=300),
            at(5),
        )
        rows = []
        for market, series_start, count in zip(
            MARKETS, series_starts, (600, 250, 60, 21, 4, 1)
        ):
            for start, close in self.walk(series_start, count, *steps):
                high = close + self.pick(0, 1, 1)
                low = close - self.pick(-1, 1, 1)
                prices = (close + 0.5, high, low, close)
                values = [
                    self.spoil(v, chance=0.01)
                    for v in (*prices, self.pick(0.0, 0.1, 7.25))
                ]
                stored_at = start + timedelta(minutes=self.pick(1, 1, 1, 1, 2, 3, 900))
                rows.append(
                    (*market, start, *values, self.spoil(3, (None, 0, -2)), stored_at)
                )
        return rows

    def datasets(self) -> list[tuple]:
        def generate_range() -> dict | None:
            lower = to_epoch_seconds(
                at(days=self.random.randrange(-25, 20))
            ) + self.pick(0, 0, 1, 59)
            upper = lower + self.pick(0, 30, -60, 86_400, 5_000_000, 5_000_000)
            bounds = {
                "from": self.spoil(lower, [None], 0.15),
                "to": self.spoil(upper, [None], 0.15),
            }
            return self.spoil(bounds, [None], 0.15)

        markets = [*MARKETS[:2], *MARKETS[:4]]
        rows = [
            (9 - n, *m, [generate_range() for _ in range(4)])
            for n, m in enumerate(markets)
        ]
        return [*rows, (20, *MARKETS[4], None), (21, *MARKETS[4], [])]

    def runs(self) -> list[tuple]:
        start_dates = (
            None,
            "1900-01-01",
            "2023-09-01",
            "2023-10-01T02:15:00.5",
            "2023-09-20 03:07:00",
        )
        end_dates = (
            None,
            "9999-12-31",
            "2024-03-01",
            "2023-11-20T10:31:00.000001",
            "2023-09-30",
        )
        invalid_dates = (
            "",
            "2023-02-29",
            "2023-10-01 24:00:00",
            "2023-10-1",
            "2023-10-01\n",
            "soon",
        )
        rows = []
        for run_id in range(60):
            thresholds = {"down": self.pick(-0.1, -0.4, 0.3), "up": 0.1}
            thresholds["persistence"] = self.pick(1, 2, 4)
            periods = {"short": self.pick(1, 3, 10), "long": self.pick(8, 21, 500)}
            periods["signal"] = self.spoil(5, (0, 2.5, "5", None), 0.15)
            params = json.dumps({**periods, "thresholds": thresholds})
            rows.append(
                (
                    run_id,
                    *self.pick(*MARKETS, *MARKETS[:2] * 4, ("nowhere", "AAA", "ZZZ")),
                    self.pick(1, 1, 7, 60, 60, 1440, 50_000, 2**31 - 1, 0),
                    self.pick(
                        "MACD", "MACD", "MACD", "dummy", "momentum", "breakout", "macd"
                    ),
                    self.spoil(params, (None, params[:20], params + "}"), 0.1),
                    self.spoil(self.pick(*start_dates), invalid_dates, 0.1),
                    self.spoil(self.pick(*end_dates), invalid_dates, 0.05),
                    self.pick(None, 0, -3, 1, 12, 30),
                    *[self.pick(None, 0.0, 0.4) for _ in range(2)],
                    self.pick(None, "taker", "Taker"),
                    self.pick(None, 0.0),
                    *[self.pick(None, 0.0, 2.5) for _ in range(2)],
                    *[self.pick(None, 0.5) for _ in range(2)],
                )
            )
        return rows

    def advice_log(self) -> list[tuple]:
        advice_values = (
            "long",
            "long",
            "short",
            "short",
            "hold",
            "hold",
            None,
            "LONG",
            " long",
            "",
        )
        steps = (timedelta(minutes=1), timedelta(hours=5), timedelta(microseconds=1))
        return [
            (
                run_id,
                start,
                self.spoil(close, (None, 0.0, -1.0)),
                self.pick(*advice_values),
            )
            for run_id, count in (
                (0, 300),
                (1, 40),
                (2, 40),
                (3, 25),
                (4, 2),
                (5, 1),
                (99, 30),
            )
            for start, close in self.walk(at(0), count, *steps)
        ] + [(6, at(minute), 5.0, "hold") for minute in range(3)]

    def calls(self) -> list[tuple]:
        run_ids = (None, 99, *range(12))
        return [
            (
                call_id,
                self.pick(*run_ids),
                "dummy",
                at(self.random.randrange(-260, 900)),
            )
            for call_id in range(80)
        ] + [(100 + run_id, run_id, "dummy", at(hours=-3)) for run_id in range(8)]

    def archive(self) -> dict[str, list[tuple]]:
        runs, candles, indicator_rows, trades, roundtrips = [], [], [], [], []
        steps = [timedelta(hours=hours) for hours in (*[6] * 12, 24, 24, 0.5)]
        shared_series = self.walk(at(days=2), 110, *steps)
        per_run_series = [
            self.walk(at(0), count, *steps, timedelta(days=45))
            for count in (200, 30, 2, 1, 0)
        ]
        pre_epoch_series = self.walk(
            datetime(1969, 12, 30, 0, 0, 0, 500_000), 20, *steps
        )
        for run_id, series in enumerate(
            [*[shared_series] * 7, *per_run_series, pre_epoch_series]
        ):
            if run_id != 1:
                balance = {2: None, 3: 0.0}.get(run_id, 1000.0)
                strategy = self.pick("MACD", "macd")
                history_size = self.pick(0, 1, 5, 5, 200)
                runs.append(
                    (
                        run_id,
                        *MARKETS[run_id // 8],
                        360,
                        strategy,
                        history_size,
                        2.0,
                        balance,
                    )
                )
            sequence, entries = 0, {}
            for start, close in series:
                candles.append(
                    (run_id, start, close, close, None, self.spoil(close, (None, 0.0)))
                )
                hist = self.pick(0.025, -0.025, 0.5, 0.5, 0.5, -0.5, -0.5, None)
                indicators = self.spoil(
                    {"hist" if run_id else "Hist": hist, "rsi": 1.0}, (None, {})
                )
                indicator_rows.append(
                    (run_id, start + timedelta(minutes=self.spoil(0, [1])), indicators)
                )
                for _ in range(self.pick(*[0] * (4 + 6 * run_id), 1, 1, 2)):
                    sequence += self.pick(1, 1, 5)
                    date = start + timedelta(seconds=self.spoil(0, (90.5, -1), 0.1))
                    amount = self.spoil(10.0, [None], 0.1)
                    balance = self.spoil(10 * close, (None, 0.0), 0.1)
                    action = self.pick("buy", "buy", "sell")
                    trades.append((run_id, sequence, date, action, amount, balance))
                    if action == "buy":
                        entries[date] = balance
                    else:
                        roundtrips += [
                            (run_id, t, date, entry_balance, balance)
                            for t, entry_balance in entries.items()
                        ]
                        entries = {}
        sampled_roundtrips = {
            trip[:2]: trip for trip in roundtrips if self.random.random() < 0.9
        }
        return {
            "result_runs": runs,
            "result_candles": self.with_copies(candles),
            "result_indicators": indicator_rows,
            "result_trades": self.with_copies(
                [*trades, (77, 0, at(0), "buy", 1.0, 1.0)]
            ),
            "result_roundtrips": self.with_copies(
                [*sampled_roundtrips.values(), (77, at(9), at(3), 5.0, 5.0)]
            ),
        }
