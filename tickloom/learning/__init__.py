"""Models fitted on candle history: direction, return, volatility and market regime."""
