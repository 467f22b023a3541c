"""DuckDB reference queries for the ingestion plans."""

from tickloom.plans.shared_sql import ROUTED, VALIDATED, hour_key

FRAMES_ROUTE = f"WITH {ROUTED} SELECT seq, stream_name, stream_type, route FROM routed"

TRADES_VALIDATE = f"""WITH {VALIDATED}
SELECT seq, event_type, event_time_ms, symbol, agg_trade_id, price, quantity, first_trade_id,
    last_trade_id, trade_time_ms, is_buyer_maker,
    make_timestamp(trade_time_ms * 1000) AS trade_time, notional, dedup_key
FROM accepted WHERE route = 'aggTrade'"""

QUOTES_VALIDATE = f"""WITH {VALIDATED}
SELECT seq, update_id, symbol, bid_price, bid_qty, ask_price, ask_qty,
    (ask_price::DECIMAL(19,8) - bid_price)::DECIMAL(19,8) AS spread,
    ((ask_price::DECIMAL(20,8) + bid_price) * 0.5)::DECIMAL(22,9) AS mid_price,
    ask_price < bid_price AS is_crossed, dedup_key
FROM accepted WHERE route = 'bookTicker'"""

REJECTS_QUARANTINE = f"""WITH {VALIDATED}
SELECT seq, run_id, stream_name, stream_type, reasons, raw FROM checked WHERE reasons IS NOT NULL"""

REJECTS_REDRIVE = f"""WITH {VALIDATED},
repaired AS (
    SELECT seq, symbol, agg_trade_id, price, quantity,
        event_time_ms // if(contains(reasons, 'event_time'), 1000, 1) AS event_time_ms,
        trade_time_ms // if(contains(reasons, 'trade_time'), 1000, 1) AS trade_time_ms,
        sha256('aggTrade|' || dedup_key || '|1.0.0') AS event_id
    FROM checked WHERE regexp_full_match(reasons, '(implausible_ts:[a-z_]+,?)+'))
SELECT * FROM repaired
WHERE least(event_time_ms, trade_time_ms) >= 1500000000000
    AND greatest(event_time_ms, trade_time_ms) <= 4000000000000"""

INGEST_BATCH = f"""WITH {VALIDATED},
fates AS (
    SELECT *, CASE WHEN reasons IS NOT NULL THEN 'rejected'
        WHEN seq > min(seq) OVER (PARTITION BY reasons, route, dedup_key) THEN 'duplicate'
        ELSE route END AS fate
    FROM checked)
SELECT {hour_key("us")} AS hour_key, count(*) AS n_frames,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'duplicate') AS n_duplicates,
    count(*) FILTER (fate = 'aggTrade') AS n_trades,
    count(*) FILTER (fate = 'bookTicker') AS n_quotes,
    coalesce(sum(notional) FILTER (fate = 'aggTrade'), 0) AS notional
FROM fates GROUP BY ALL"""

INGEST_TOTALS = f"""WITH {VALIDATED}
SELECT run_id, count(*) AS received, count(*) - count(reasons) AS processed,
    count(reasons) AS failed,
    count(*) FILTER (reasons IS NULL AND route = 'aggTrade') AS agg_trades,
    count(*) FILTER (reasons IS NULL AND route = 'bookTicker') AS book_tickers,
    arg_max(symbol, seq) FILTER (reasons IS NULL) AS last_symbol,
    arg_max(dedup_key, seq) FILTER (reasons IS NULL) AS last_dedup_key
FROM checked GROUP BY ALL"""

HEARTBEATS = f"""WITH {VALIDATED}
SELECT run_id, count(*) FILTER (reasons IS NULL) OVER so_far AS processed, seq,
    count(reasons) OVER so_far AS failed,
    count(*) FILTER (reasons IS NULL AND route = 'aggTrade') OVER so_far AS agg_trades,
    count(*) FILTER (reasons IS NULL AND route = 'bookTicker') OVER so_far AS book_tickers,
    symbol AS last_symbol, dedup_key AS last_dedup_key
FROM checked WINDOW so_far AS (PARTITION BY run_id ORDER BY seq)
QUALIFY reasons IS NULL AND processed % 100 = 0"""


def _split_comma_list_sql(list_expr: str) -> str:
    split_expr = f"string_split({list_expr}, ',')"
    trimmed_expr = rf"[regexp_replace(e, '^\s+|\s+$', '', 'g') FOR e IN {split_expr}]"
    return f"[e FOR e IN {trimmed_expr} IF e <> '']"


SUBSCRIPTIONS_EXPAND = f"""WITH lists AS (
    SELECT collector_id, {_split_comma_list_sql("symbols")} AS symbols,
        {_split_comma_list_sql("coalesce(stream_types, 'aggTrade,bookTicker')")} AS types
    FROM collectors),
places AS (SELECT *, unnest(range(len(symbols) * len(types))) AS i FROM lists)
SELECT collector_id, (i + 1)::INT AS stream_no, lower(symbols[i // len(types) + 1]) AS symbol,
    types[i % len(types) + 1] AS stream_type, symbol || '@' || stream_type AS stream_name
FROM places"""

SUBSCRIPTION_COVERAGE = f"""WITH {ROUTED},
expected AS (SELECT DISTINCT collector_id, stream_name FROM ({SUBSCRIPTIONS_EXPAND})),
observed AS (
    SELECT collector_id, stream_name, count(*) AS n, make_timestamp(max(us)) AS last_seen_at
    FROM routed WHERE stream_name <> '' GROUP BY ALL)
SELECT collector_id, stream_name,
    CASE WHEN n IS NULL THEN 'missing' WHEN expected.stream_name IS NULL THEN 'unexpected'
        ELSE 'ok' END AS status,
    coalesce(n, 0) AS n_frames, last_seen_at
FROM expected FULL JOIN observed USING (collector_id, stream_name)"""
