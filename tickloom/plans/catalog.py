"""Registry of predefined jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    abuse,
    feed_quality,
    ingestion,
    learning,
    markets,
    operations,
    stores,
    streams,
)
from tickloom.streaming.event_files import HourlyEventFiles
from tickloom.streaming.gap_tracker import GapTracker
from tickloom.streaming.job import StreamJob
from tickloom.streaming.landing import EventLanding, WatermarkedTradeDedup
from tickloom.streaming.monitors import RejectAlerts, SlidingDelay
from tickloom.streaming.spike_alerts import PriceSpikeAlerts
from tickloom.streaming.top_of_book import TopOfBook
from tickloom.streaming.trade_quote_join import TradeQuoteJoin
from tickloom.streaming.trading import LiveBars, TradingSessions

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingestion,
        streams,
        stores,
        feed_quality,
        operations,
        markets,
        abuse,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}

# Streaming jobs that can run continuously on a landing directory, alongside the ingestion service.
STREAMS: dict[str, type[StreamJob]] = {
    "event_dedup": EventLanding,
    "hourly_event_files": HourlyEventFiles,
    "watermark_dedup": WatermarkedTradeDedup,
    "reject_alerts": RejectAlerts,
    "sliding_lag": SlidingDelay,
    "trade_bars": LiveBars,
    "trade_sessions": TradingSessions,
    "top_of_book": TopOfBook,
    "gap_tracker": GapTracker,
    "price_spikes": PriceSpikeAlerts,
    "trade_quote_join": TradeQuoteJoin,
}
