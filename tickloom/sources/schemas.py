"""Schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

MARKET_KEYS = ("exchange", "asset", "currency")
RUN_KEYS = ("run_id",)
PRICE_COLUMNS = ("open", "high", "low", "close")

# The columns of the candle window passed to a strategy, in order.
CANDLE_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "trades")

MARKET_FIELDS = "exchange string, asset string, currency string"
PRICE_FIELDS = "open double, high double, low double, close double"
CANDLE_FIELDS = f"start timestamp_ntz, {PRICE_FIELDS}, volume double, trades bigint"
RANGES_FIELD = "ranges array<struct<`from` bigint, `to` bigint>>"

SCHEMAS = {
    "ticks": f"""
        tick_id bigint, {MARKET_FIELDS}, ts timestamp_ntz, price double, size double,
        received_at timestamp_ntz""",
    "candles": f"{MARKET_FIELDS}, {CANDLE_FIELDS}, stored_at timestamp_ntz",
    "datasets": f"dataset_id bigint, {MARKET_FIELDS}, {RANGES_FIELD}",
    "runs": f"""
        run_id bigint, {MARKET_FIELDS}, candle_size int, strategy string, params string,
        date_start string, date_end string, history_size int, fee_maker double, fee_taker double,
        fee_using string, slippage double, asset0 double, currency0 double,
        risk_free_return double, short_ratio double""",
    "advice_log": "run_id bigint, start timestamp_ntz, close double, advice string",
    "advice_calls": """
        call_id bigint, run_id bigint, strategy string, called_at timestamp_ntz, body string,
        reply string""",
    "responses": """
        response_id bigint, endpoint string, run_id bigint, received_at timestamp_ntz,
        request string, body string""",
    "result_runs": f"""
        run_id bigint, {MARKET_FIELDS}, candle_size int, strategy string, history_size int,
        risk_free_return double, start_balance double""",
    "result_candles": f"run_id bigint, start timestamp_ntz, {PRICE_FIELDS}",
    "result_indicators": "run_id bigint, date timestamp_ntz, indicators map<string, double>",
    "result_trades": """
        run_id bigint, trade_seq bigint, date timestamp_ntz, action string, amount double,
        balance double""",
    "result_roundtrips": """
        run_id bigint, entry_at timestamp_ntz, exit_at timestamp_ntz, entry_balance double,
        exit_balance double""",
}
