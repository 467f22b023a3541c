"""DuckDB reference queries for the final output of the deterministic streaming plans."""

from tickloom.plans.abuse_sql import SPIKES_IN_TRADES
from tickloom.plans.ingestion_sql import INGEST_TOTALS
from tickloom.plans.markets_sql import TRADE_BARS
from tickloom.plans.shared_sql import TRADES, VALIDATED, period
from tickloom.plans.stores_sql import HOURLY_EVENT_FILES

INGEST_STREAM = INGEST_TOTALS
STREAM_HOURLY_EVENT_FILES = HOURLY_EVENT_FILES

INGEST_RESTART = f"""WITH {VALIDATED}
SELECT seq, run_id,
    CASE WHEN reasons IS NOT NULL THEN 'rejects' WHEN route = 'aggTrade' THEN 'trades'
        ELSE 'quotes' END AS sink,
    if(reasons IS NULL, dedup_key, NULL) AS dedup_key
FROM checked"""

STREAM_REJECT_ALERTS = f"""WITH {VALIDATED},
windowed AS (SELECT collector_id, {period("us", 600)} AS window_start, reasons FROM checked),
windows AS (
    SELECT collector_id, window_start, count(*) AS n_frames, count(reasons) AS n_rejected
    FROM windowed GROUP BY ALL HAVING n_rejected >= 3 AND n_rejected * 10 > n_frames),
tallies AS (
    SELECT collector_id, window_start, reason, count(*) AS n
    FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM windowed) GROUP BY ALL)
SELECT collector_id, window_start, n_frames, n_rejected, n_rejected / n_frames AS reject_share,
    first(reason ORDER BY n DESC, reason) AS top_reason
FROM windows JOIN tallies USING (collector_id, window_start) GROUP BY ALL"""

STREAM_SLIDING_LAG = """WITH spread AS (
    SELECT symbol, epoch_us(arrived_at) // 60000000 - unnest(range(5)) AS m,
        (epoch_us(arrived_at) - trade_time_ms * 1000) / 1e3 AS delay
    FROM trade_ticks)
SELECT symbol, make_timestamp(m * 60000000) AS window_start, count(*) AS n_rows,
    count(*) FILTER (delay > 1000) AS n_slow, count(*) FILTER (delay < 0) AS n_ahead,
    min(delay) AS min_delay_ms, max(delay) AS max_delay_ms
FROM spread GROUP BY ALL"""

STREAM_TRADE_BARS = f"""
SELECT symbol, bar_start, open_price, high_price, low_price, close_price, n_trades, volume
FROM ({TRADE_BARS}) WHERE width_s = 60"""

STREAM_TRADE_SESSIONS = f"""WITH {TRADES},
marked AS (
    SELECT *, trade_time_ms - lag(trade_time_ms) OVER (PARTITION BY symbol ORDER BY trade_time_ms)
        > 30000 AS opens
    FROM trades),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY trade_time_ms) AS spell
    FROM marked)
SELECT symbol, min(trade_time) AS started_at, max(trade_time) AS ended_at, count(*) AS n_trades,
    sum(quantity) AS volume, max(price) AS high_price, min(price) AS low_price
FROM numbered GROUP BY symbol, spell"""

STREAM_TOP_OF_BOOK = """WITH applied AS (
    SELECT * FROM quote_ticks
    QUALIFY coalesce(update_id > max(update_id) OVER (
        PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
moved AS (
    SELECT *, row_number() OVER w AS place, lag(bid_price) OVER w AS previous_bid,
        lag(ask_price) OVER w AS previous_ask
    FROM applied WINDOW w AS (PARTITION BY symbol ORDER BY seq)
    QUALIFY place = 1 OR bid_price <> previous_bid OR ask_price <> previous_ask)
SELECT symbol, update_id, seq, bid_price, ask_price, previous_bid, previous_ask,
    place - lag(place, 1, 0) OVER (PARTITION BY symbol ORDER BY seq) - 1 AS n_size_updates
FROM moved"""

STREAM_GAP_TRACKER = f"""WITH {TRADES},
gaps AS (
    SELECT symbol, 1 + max(agg_trade_id) OVER (
            PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS gap_start, agg_trade_id - 1 AS gap_end, seq AS opened_seq
    FROM trade_ticks QUALIFY gap_start <= gap_end)
SELECT gaps.*, count(seq) AS n_filled,
    if(count(seq) = gap_end - gap_start + 1, max(seq), NULL) AS closed_seq
FROM gaps LEFT JOIN trades
    ON trades.symbol = gaps.symbol AND agg_trade_id BETWEEN gap_start AND gap_end
GROUP BY 1, 2, 3, 4"""

STREAM_PRICE_SPIKES = f"""WITH trades AS (
    SELECT *, make_timestamp(trade_time_ms * 1000) AS trade_time FROM trade_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1)
SELECT symbol, agg_trade_id, price, trade_time, median_price, deviation
FROM ({SPIKES_IN_TRADES.format(order="seq")})"""

STREAM_TRADE_QUOTE_JOIN = """WITH offered AS (
    SELECT *, epoch_us(arrived_at) AS us, us // 1000000 + unnest([0, 1]) AS slot FROM quote_ticks)
SELECT t.seq, t.symbol, agg_trade_id, price, update_id, bid_price, ask_price
FROM trade_ticks t LEFT JOIN offered q
    ON t.symbol = q.symbol AND epoch_us(t.arrived_at) // 1000000 = slot
        AND epoch_us(t.arrived_at) - us BETWEEN 0 AND 1000000
QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY update_id DESC, q.seq) = 1"""
