"""The strategy interface, the strategy registry and the built-in strategies."""

from tickloom.strategies.base import (
    HOLD,
    LONG,
    SHORT,
    UNLIMITED,
    Advice,
    Strategy,
    StrategyRegistry,
)
from tickloom.strategies.builtin import (
    Breakout,
    Checksum,
    Confirmed,
    Crossover,
    Momentum,
    TrailingStop,
    default_registry,
)

__all__ = [
    "HOLD",
    "LONG",
    "SHORT",
    "UNLIMITED",
    "Advice",
    "Breakout",
    "Checksum",
    "Confirmed",
    "Crossover",
    "Momentum",
    "Strategy",
    "StrategyRegistry",
    "TrailingStop",
    "default_registry",
]
