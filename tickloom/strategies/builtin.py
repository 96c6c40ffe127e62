"""Built-in strategies, which also serve as examples of vectorized implementations."""

from abc import abstractmethod
from collections import deque
from collections.abc import Mapping

import numpy as np

from tickloom.sources.schemas import CANDLE_VALUE_COLUMNS
from tickloom.strategies.base import (
    HOLD,
    LONG,
    SHORT,
    UNLIMITED,
    Advice,
    AdviceBatch,
    Strategy,
    StrategyRegistry,
    to_advice_sequence,
    split_advice,
)

HIGH, LOW, CLOSE = map(CANDLE_VALUE_COLUMNS.index, ("high", "low", "close"))

# Advice labels indexed by the checksum modulo 3.
CHECKSUM_ADVICE = (HOLD, LONG, SHORT)

# A sum within this tolerance above an integer equals it to six decimals and is not rounded up.
CHECKSUM_TOLERANCE = 5e-7


class VectorizedStrategy(Strategy):
    """Base class for strategies that implement only the batch method, ``advise_many``."""

    memory = 0

    def advice(self, window: np.ndarray) -> Advice:
        return to_advice_sequence(self.advise_many(window[np.newaxis]))[0]

    @abstractmethod
    def advise_many(self, windows: np.ndarray) -> AdviceBatch:
        """Return one result per window; ``windows`` has shape (windows, candles, 6)."""


class Checksum(VectorizedStrategy):
    """Derives arbitrary but deterministic advice from the window's sum, for smoke testing."""

    window_size = 5

    def advise_many(self, windows: np.ndarray) -> np.ndarray:
        checksums = np.ceil(windows.sum(axis=(1, 2)) - CHECKSUM_TOLERANCE)
        remainders = np.nan_to_num(checksums, posinf=0, neginf=0) % len(CHECKSUM_ADVICE)
        return np.take(CHECKSUM_ADVICE, remainders.astype(int))


class Momentum(VectorizedStrategy):
    """Signals long if the close rose over the window, and short if it fell."""

    def __init__(self, window_size: int = 10):
        self.window_size = window_size

    def advise_many(self, windows: np.ndarray) -> np.ndarray:
        first_close = windows[:, 0, CLOSE]
        last_close = windows[:, -1, CLOSE]
        return np.select(
            [last_close > first_close, last_close < first_close], [LONG, SHORT], HOLD
        )


class Breakout(VectorizedStrategy):
    """Signals when the close breaks out of the price range of the window's previous candles."""

    def __init__(self, window_size: int = 20):
        self.window_size = window_size

    def advise_many(self, windows: np.ndarray) -> np.ndarray:
        close = windows[:, -1, CLOSE]
        previous_candles = windows[:, :-1]
        above_high = close > previous_candles[:, :, HIGH].max(axis=1)
        below_low = close < previous_candles[:, :, LOW].min(axis=1)
        return np.select([above_high, below_low], [LONG, SHORT], HOLD)


class Crossover(VectorizedStrategy):
    """Signals on the spread between fast and slow moving averages of the close, and reports both.

    Request parameters have the form ``{"short", "long", "thresholds": {"up", "down"}}``.
    """

    def __init__(
        self, short: int = 10, long: int = 21, up: float = 0.0, down: float = 0.0
    ):
        if {type(short), type(long)} != {int} or min(short, long) < 1:
            raise ValueError("short and long must be whole numbers of at least 1")
        if not {type(up), type(down)} <= {int, float}:
            raise TypeError("the thresholds must be numbers")
        self.short = short
        self.long = long
        self.up = float(up)
        self.down = float(down)
        self.window_size = max(short, long)

    def configure(self, params: Mapping[str, object]) -> "Crossover":
        thresholds = params["thresholds"]
        return Crossover(
            params["short"], params["long"], thresholds["up"], thresholds["down"]
        )

    def advise_many(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        fast, slow = (
            windows[:, -period:, CLOSE].mean(axis=1)
            for period in (self.short, self.long)
        )
        # Round so that floating-point error cannot push a spread equal to a threshold past it.
        spread = np.round(fast - slow, 9)
        labels = np.select([spread > self.up, spread < self.down], [LONG, SHORT], HOLD)
        return {"advice": labels, "fast": fast, "slow": slow}


class Confirmed(Strategy):
    """Forwards another strategy's advice once it is the same for ``calls`` consecutive calls."""

    def __init__(self, inner: Strategy, calls: int = 3):
        self.inner = inner
        self.window_size = inner.window_size
        self.memory = None if inner.memory is None else inner.memory + calls - 1
        self.recent: deque[str | None] = deque(maxlen=calls)

    def advice(self, window: np.ndarray) -> Advice:
        label, _ = split_advice(self.inner.advice(window))
        self.recent.append(label)
        votes = self.recent.count(label)
        is_confirmed = votes == self.recent.maxlen
        return {
            "advice": label if is_confirmed else HOLD,
            "proposed": label,
            "votes": votes,
        }


class TrailingStop(Strategy):
    """Enters on a long signal; exits on a short one or below ``floor`` times the peak since entry.

    Each result also includes the ``reason``, a ``holding`` flag and the current ``position``.
    """

    memory = UNLIMITED

    def __init__(self, signal: Strategy | None = None, floor: float = 0.97):
        self.signal = signal or Breakout()
        self.window_size = self.signal.window_size
        self.floor = floor
        self.position: dict[str, float] | None = None

    def advice(self, window: np.ndarray) -> Advice:
        return self._follow(self.signal.advice(window), float(window[-1, CLOSE]))

    def advise_many(self, windows: np.ndarray) -> list[Advice]:
        signals = to_advice_sequence(self.signal.advise_many(windows))
        return list(map(self._follow, signals, windows[:, -1, CLOSE].tolist()))

    def _follow(self, signal: Advice, close: float) -> Advice:
        label, _ = split_advice(signal)
        position = self.position
        advice = HOLD
        reason = None
        if position is None:
            if label == LONG:
                position = {"entry": close, "peak": close}
                advice = LONG
                reason = "entry"
        elif round(close / position["peak"], 9) < self.floor:
            position, advice, reason = None, SHORT, "stop"
        elif label == SHORT:
            position, advice, reason = None, SHORT, "exit"
        elif close > position["peak"]:
            position = {**position, "peak": close}
        self.position = position
        return {
            "advice": advice,
            "reason": reason,
            "holding": position is not None,
            "position": position,
        }


def default_registry() -> StrategyRegistry:
    """Create a registry of the built-in window strategies, which users can extend."""
    return StrategyRegistry(dummy=Checksum(), momentum=Momentum(), breakout=Breakout())
