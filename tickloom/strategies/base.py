"""The interface for user-defined strategies evaluated in backtests, log replays and streams."""

import copy
import json
import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

LONG = "long"
SHORT = "short"
HOLD = "hold"

UNLIMITED = math.inf

Advice = str | Mapping[str, object] | None

# Advice for a batch of windows: one result per window, or a mapping with one array per key.
AdviceBatch = Sequence[Advice] | np.ndarray | Mapping[str, np.ndarray]


class Strategy(ABC):
    """A rule that computes advice for the latest candle from a trailing window of candles.

    Strategies are serialized to executors, so they must be picklable. Windows are evaluated in
    parallel and may be evaluated twice. The advice must therefore depend only on the window, unless
    the strategy declares itself stateful through ``memory``.
    """

    window_size: int
    """The number of candles the strategy requires."""

    memory: int | float | None = None
    """The number of previous calls that can affect a result; ``UNLIMITED`` if unbounded.

    If positive, the strategy may keep arbitrary state in its attributes. Each backtest run and
    each series in a stream then gets its own copy, which receives its windows in order, starting
    at the end of the warm-up.

    Replaying logged calls requires an explicit value. An integer lets the replay distribute the
    calls across tasks, while ``UNLIMITED`` opts in to processing all of them in a single task.
    """

    def configure(self, params: Mapping[str, object]) -> "Strategy":
        """Return the strategy configured with a request's ``params``; its window size may differ.

        Override this to accept parameters, and return a new instance. Exceptions typical of an
        invalid key, type or value reject the request as ``bad_params``.
        """
        return self

    @abstractmethod
    def advice(self, window: np.ndarray) -> Advice:
        """Return advice for the last row of ``window``.

        ``window`` has at least ``window_size`` rows of open, high, low, close, volume and trades,
        oldest first. Return a label, or a mapping with the label under ``advice`` and any extras.
        In a backtest, each extra key becomes an ``ind_`` column of the joint frame, whether its
        values are numbers, strings, booleans, lists or records.
        """

    def advise_many(self, windows: np.ndarray) -> AdviceBatch:
        """Return advice for a read-only batch of windows. Override with vectorized code for speed."""
        return [self.advice(window.copy()) for window in windows]


class StrategyRegistry(Mapping[str, Strategy]):
    """A mapping of strategies, keyed by the exact name used in requests."""

    def __init__(self, **strategies: Strategy):
        self._strategies: dict[str, Strategy] = {}
        for name, strategy in strategies.items():
            self.register(name, strategy)

    def register(self, name: str, strategy: Strategy) -> "StrategyRegistry":
        """Register a strategy, replacing any existing one with the same name."""
        if not _has_valid_window_size(strategy):
            raise ValueError(
                f"strategy {name!r} needs a whole window_size of at least 1"
            )
        self._strategies[name] = strategy
        return self

    @property
    def configurable(self) -> list[str]:
        """The names of the strategies that accept request parameters."""
        return [
            name
            for name in self
            if type(self[name]).configure is not Strategy.configure
        ]

    @property
    def remembering(self) -> list[str]:
        """The names of the stateful strategies, whose advice depends on previous calls."""
        return [name for name in self if self[name].memory]

    def for_request(self, name: str, params_json: str | None) -> Strategy | None:
        """Return the named strategy configured with JSON parameters, or ``None`` if invalid."""
        if name not in self.configurable:
            return self[name]
        try:
            params = (
                {}
                if params_json is None
                else json.loads(params_json, parse_constant=int)
            )
            configured = (
                self[name].configure(params) if isinstance(params, dict) else None
            )
        except (ArithmeticError, LookupError, RecursionError, TypeError, ValueError):
            return None
        return configured if configured and _has_valid_window_size(configured) else None

    def for_adviser(self, adviser: Mapping[str, object]) -> Strategy:
        """Return a row's ``strategy``, configured with its ``params`` field if present."""
        name = adviser["strategy"]
        return (
            self.for_request(name, adviser["params"])
            if "params" in adviser
            else self[name]
        )

    def __getitem__(self, name: str) -> Strategy:
        return self._strategies[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._strategies)

    def __len__(self) -> int:
        return len(self._strategies)


def split_advice(advice: Advice) -> tuple[str | None, str | None]:
    """Split advice into its label and a JSON object of its extra keys; either may be ``None``."""
    if advice is None or isinstance(advice, str):
        return advice, None
    if not isinstance(advice, Mapping):
        raise TypeError(
            f"a strategy must return a word or a mapping, not {type(advice).__name__}"
        )
    extras = dict(advice)
    label = extras.pop("advice", None)
    return label if isinstance(label, str) else None, (
        _ENCODER.encode(extras) if extras else None
    )


def to_advice_sequence(batch: AdviceBatch) -> Sequence[Advice]:
    """Convert the output of ``advise_many`` to one ``advice``-style result per window."""
    if not isinstance(batch, Mapping):
        return batch
    columns = (np.asarray(column).tolist() for column in batch.values())
    return [dict(zip(batch, row)) for row in zip(*columns, strict=True)]


def serialize_state(strategy: Strategy) -> bytes:
    """Serialize a strategy's attributes, including those of nested strategies."""
    return cloudpickle.dumps(_get_attributes(strategy))


def restore_state(strategy: Strategy, state: bytes | None) -> Strategy:
    """Copy an unused strategy and load ``state``, if any. Stateless strategies are not copied."""
    if not strategy.memory:
        return strategy
    return _restore_attributes(
        copy.deepcopy(strategy), cloudpickle.loads(state) if state else {}
    )


def _get_attributes(strategy: Strategy) -> dict[str, object]:
    attributes = vars(strategy).items()
    return {
        name: _get_attributes(v) if isinstance(v, Strategy) else v
        for name, v in attributes
    }


def _restore_attributes(strategy: Strategy, attributes: dict[str, object]) -> Strategy:
    for name, value in attributes.items():
        inner = getattr(strategy, name, None)
        setattr(
            strategy,
            name,
            _restore_attributes(inner, value) if isinstance(inner, Strategy) else value,
        )
    return strategy


def _has_valid_window_size(strategy: Strategy) -> bool:
    return isinstance(strategy.window_size, int) and strategy.window_size >= 1


def _to_json_serializable(value: object) -> object:
    return value.tolist() if isinstance(value, np.generic | np.ndarray) else str(value)


_ENCODER = json.JSONEncoder(separators=(",", ":"), default=_to_json_serializable)
