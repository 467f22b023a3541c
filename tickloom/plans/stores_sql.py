"""DuckDB reference queries for the store plans."""

from tickloom.plans.shared_sql import (
    ALL_QUOTES,
    CHECKED,
    ENVELOPES,
    TRADES,
    VALIDATED,
    hour_key,
    period,
    upper,
)

_INGEST_HOUR = hour_key("epoch_us(ingested_at)")

_KEYED_EVENTS = f"""documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at),
        CASE WHEN json_valid(payload) THEN payload::JSON END AS document,
        CASE event_type WHEN 'aggTrade' THEN '$.a' WHEN 'bookTicker' THEN '$.u' END AS id_path
    FROM landed_events),
keyed AS (
    SELECT *, CASE WHEN json_type(document, '$.s') = 'VARCHAR'
            AND json_type(document, id_path) IN ('BIGINT', 'UBIGINT')
        THEN {upper("json_extract_string(document, '$.s')")} || ':'
            || TRY_CAST(json_extract_string(document, id_path) AS BIGINT) END AS dedup_key
    FROM documents)"""

HOURLY_EVENT_FILES = f"""WITH {ENVELOPES}
SELECT {_INGEST_HOUR} AS hour_key, event_type, count(*) AS n_events,
    count(DISTINCT event_id) AS n_ids, count(DISTINCT partition_key) AS n_keys,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    max(occurred_at) AS max_occurred_at
FROM envelopes GROUP BY ALL"""

REPLAY_SAFE_APPEND = f"""WITH {ENVELOPES}
SELECT event_id, seq, event_type, partition_key, occurred_at, ingested_at
FROM envelopes WHERE event_id NOT IN (SELECT event_id FROM landed_events)
QUALIFY seq = min(seq) OVER (PARTITION BY event_id)"""

EVENT_STORE_COMPACT = f"""WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1 AS kept
    FROM landed_events)
SELECT {_INGEST_HOUR} AS hour_key, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
    count(*) FILTER (NOT kept) AS rows_removed, min(event_id) FILTER (kept) AS min_event_id
FROM marked GROUP BY ALL"""

PARTITION_KEY_LAYOUT = """
SELECT partition_key, count(*) AS n_rows, count(DISTINCT event_id) AS n_ids,
    sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER () AS row_share,
    make_timestamp(max(epoch_us(ingested_at))) AS last_ingested_at
FROM landed_events WHERE length(partition_key) <= 256 GROUP BY partition_key"""

ENVELOPE_CHECKS = rf"""WITH {_KEYED_EVENTS}
SELECT event_id, ingested_at, concat_ws(',',
    if(NOT regexp_full_match(schema_version, '\d+\.\d+\.\d+'), 'bad_version', NULL),
    if(regexp_replace(extras, '[ \t\r\n]', '', 'g') <> '{{}}', 'extra_fields', NULL),
    if(length(partition_key) > 256, 'long_partition_key', NULL),
    if(event_type IS NULL, 'missing:event_type', NULL),
    if(occurred_at IS NULL, 'missing:occurred_at', NULL),
    if(partition_key IS NULL, 'missing:partition_key', NULL),
    if(payload IS NULL, 'missing:payload', NULL),
    if(schema_version IS NULL, 'missing:schema_version', NULL),
    if(source IS NULL, 'missing:source', NULL),
    if(payload IS NOT NULL AND json_type(document) IS DISTINCT FROM 'OBJECT',
        'payload_not_object', NULL)) AS violations
FROM keyed WHERE violations <> ''"""

EVENT_ID_AUDIT = f"""WITH {_KEYED_EVENTS}
SELECT event_id, ingested_at,
    sha256(event_type || '|' || dedup_key || '|' || schema_version) AS expected_id,
    if(expected_id IS NULL, 'unverifiable', 'mismatch') AS status
FROM keyed WHERE expected_id IS DISTINCT FROM event_id"""

_REVALIDATED = f"""{_KEYED_EVENTS},
routed AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY ingested_at, keyed.payload) AS seq, event_type AS route,
        document AS payload, ingested_at
    FROM keyed WHERE event_type IN ('aggTrade', 'bookTicker') AND json_type(document) = 'OBJECT'),
{CHECKED}"""

EVENT_STORE_REPLAY = f"""WITH {_REVALIDATED}
SELECT route AS event_type, symbol, venue_id, ingested_at, price, quantity, bid_price, ask_price,
    count(*) OVER copies AS n_copies
FROM accepted WINDOW copies AS (PARTITION BY route, symbol, venue_id)
QUALIFY seq = min(seq) OVER copies"""

_CONTENT = """concat_ws('|', event_type, event_time_ms, price, quantity, first_trade_id,
        last_trade_id, trade_time_ms, is_buyer_maker, bid_price, bid_qty, ask_price, ask_qty)"""
EVENT_STORE_RECONCILE = f"""WITH {_REVALIDATED}, {TRADES}, {ALL_QUOTES},
stored AS (
    SELECT route, symbol, venue_id, epoch_us(ingested_at) AS stored_us, {_CONTENT} AS kept
    FROM accepted QUALIFY seq = min(seq) OVER (PARTITION BY route, symbol, venue_id)),
received AS (
    SELECT if(update_id IS NULL, 'aggTrade', 'bookTicker') AS route, symbol,
        coalesce(agg_trade_id, update_id) AS venue_id, us, {_CONTENT} AS sent
    FROM (FROM trades UNION ALL BY NAME FROM all_quotes))
SELECT route AS stream_type, {hour_key("coalesce(us, stored_us)")} AS hour_key,
    count(*) FILTER (sent = kept) AS n_matching, count(*) FILTER (sent <> kept) AS n_differing,
    count(*) FILTER (kept IS NULL) AS n_missing, count(*) FILTER (sent IS NULL) AS n_unknown
FROM received FULL JOIN stored USING (route, symbol, venue_id) GROUP BY 1, 2"""

SCHEMA_VERSION_MIGRATE = f"""WITH {_KEYED_EVENTS}
SELECT sha256(event_type || '|' || dedup_key || '|2.0.0') AS event_id, event_type, dedup_key,
    count(*) AS n_rows, count(DISTINCT keyed.event_id) AS n_old_ids, min(ingested_at) AS ingested_at
FROM keyed WHERE dedup_key IS NOT NULL GROUP BY event_type, dedup_key"""

TRADES_CURATE = f"""WITH {TRADES}
SELECT symbol, agg_trade_id, seq, price, quantity, is_buyer_maker, trade_time,
    {hour_key("trade_time_ms * 1000")} AS hour_key, notional,
    symbol || ':' || agg_trade_id AS dedup_key,
    sha256('aggTrade|' || dedup_key || '|1.0.0') AS event_id, n_copies
FROM trades"""

QUOTES_CURATE = f"""WITH {ALL_QUOTES}
SELECT symbol, update_id, seq, make_timestamp(us) AS arrived_at, {hour_key("us")} AS hour_key,
    bid_price, bid_qty, ask_price, ask_qty, spread, mid AS mid_price, spread < 0 AS is_crossed,
    sha256('bookTicker|' || symbol || ':' || update_id || '|1.0.0') AS event_id, n_copies
FROM all_quotes"""

TRADES_MERGE = f"""WITH {TRADES}, {VALIDATED},
offered AS (
    SELECT symbol, agg_trade_id, 0 AS load, seq, trade_time_ms, quantity, notional FROM trades
    UNION ALL
    SELECT symbol, agg_trade_id, 1, seq, trade_time_ms, quantity, notional
    FROM accepted WHERE route = 'aggTrade'),
merged AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY load, seq) = 1)
SELECT symbol, {hour_key("trade_time_ms * 1000")} AS hour_key,
    count(*) FILTER (load = 0) AS n_stored, count(*) FILTER (load = 1) AS n_inserted,
    sum(quantity) AS volume, sum(notional) AS notional
FROM merged GROUP BY ALL"""

LATEST_QUOTE_UPSERT = f"""WITH {VALIDATED},
offered AS (
    SELECT symbol, update_id, 0 AS load, seq, bid_price, bid_qty, ask_price, ask_qty, arrived_at
    FROM quote_ticks
    UNION ALL
    SELECT symbol, update_id, 1, seq, bid_price, bid_qty, ask_price, ask_qty, arrived_at
    FROM accepted WHERE route = 'bookTicker'),
winners AS (
    SELECT *, max(update_id) FILTER (load = 0) OVER (PARTITION BY symbol) AS previous_update_id
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY update_id DESC, load, seq) = 1)
SELECT symbol, update_id, bid_price, bid_qty, ask_price, ask_qty,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    CASE WHEN load = 0 THEN 'kept' WHEN previous_update_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome,
    previous_update_id
FROM winners"""

BARS_INCREMENTAL_REFRESH = f"""WITH earliest AS (
    SELECT * FROM trade_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY arrived_at, seq) = 1)
SELECT symbol, {period("trade_time_ms * 1000", 60)} AS bar_start, count(*) AS n_trades,
    sum(quantity) AS volume, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time_ms, agg_trade_id) AS close_price,
    count(DISTINCT epoch_us(arrived_at) // 3600000000) AS n_loads
FROM earliest GROUP BY ALL"""
