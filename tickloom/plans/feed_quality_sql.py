"""DuckDB reference queries for the feed-quality plans with exact results."""

from tickloom.plans.shared_sql import (
    CONTRACT_FIELDS,
    ROUTED,
    TRADES,
    VALIDATED,
    hour_key,
    period,
    upper,
)

FRAMES_PEEK = f"""WITH {ROUTED}
SELECT stream_name, (row_number() OVER (PARTITION BY stream_name ORDER BY seq))::INT AS sample_no,
    seq, make_timestamp(us) AS arrived_at, raw
FROM routed WHERE stream_kind = 'VARCHAR' QUALIFY sample_no <= 5"""

ROUTE_COUNTS = f"""WITH {VALIDATED},
routes(route) AS (SELECT unnest(['aggTrade', 'bookTicker', 'malformed_json', 'not_an_object',
    'bad_stream_name', 'unknown_stream_type', 'payload_not_object']))
SELECT route, count(seq) AS n_frames, count(seq) - count(reasons) AS n_accepted
FROM routes LEFT JOIN checked USING (route) GROUP BY ALL"""

REJECT_REASON_COUNTS = f"""WITH {VALIDATED},
single AS (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM checked)
SELECT collector_id, reason, count(*) AS n_frames, count(*) FILTER (reason = reasons) AS n_sole,
    min(seq) AS first_seq, make_timestamp(max(us)) AS last_seen_at
FROM single GROUP BY ALL"""

FIELD_COERCION_REPORT = f"""WITH {VALIDATED}
SELECT route AS stream_type, field_name, spelling, outcome, count(*) AS n_frames
FROM outcomes GROUP BY ALL"""

PAYLOAD_KEY_DRIFT = f"""WITH {ROUTED}, {CONTRACT_FIELDS},
members AS (
    SELECT stream_type, us, unnest(json_keys(payload)) AS payload_key,
        unnest(json_type(payload, '$.*')) AS kind
    FROM routed WHERE stream_type IS NOT NULL AND json_type(payload) = 'OBJECT')
SELECT stream_type, payload_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_kind,
    count(*) AS n_frames, make_timestamp(min(us)) AS first_seen_at,
    make_timestamp(max(us)) AS last_seen_at,
    EXISTS (FROM contract_fields
        WHERE route = stream_type AND payload_key IN (wire_key, field_name)) AS in_contract
FROM members GROUP BY stream_type, payload_key, json_kind"""

ACCEPTED_FRAME_WARNINGS = f"""WITH {VALIDATED},
tested AS (
    SELECT seq, unnest([
        if(symbol <> {upper("split_part(stream_name, '@', 1)")}, 'symbol_mismatch', NULL),
        if(symbol = '', 'empty_symbol', NULL),
        if(event_type <> 'aggTrade', 'event_type_mismatch', NULL),
        if(first_trade_id > last_trade_id, 'fills_reversed', NULL),
        if(event_time_ms < trade_time_ms, 'sent_before_trade', NULL),
        if(trade_time_ms * 1000 > us + 60000000, 'future_dated', NULL),
        if(ask_price < bid_price, 'crossed', NULL)]) AS warning, stream_type, symbol
    FROM accepted)
SELECT * FROM tested WHERE warning IS NOT NULL"""

FEED_SILENCES = """WITH neighbours AS (
    SELECT collector_id, epoch_us(lag(arrived_at) OVER w) AS since, epoch_us(arrived_at) AS till,
        run_id <> lag(run_id) OVER w AS restarted
    FROM frames WINDOW w AS (PARTITION BY collector_id ORDER BY arrived_at, seq))
SELECT collector_id, make_timestamp(since) AS silent_from, make_timestamp(till) AS silent_until,
    (till - since) / 1e6 AS silent_s, restarted,
    (SELECT count(*) FROM frames f WHERE f.collector_id <> n.collector_id
        AND epoch_us(arrived_at) > since AND epoch_us(arrived_at) < till) AS n_elsewhere
FROM neighbours n WHERE till - since > 40000000"""

REDUNDANT_FEED_RACE = f"""WITH {VALIDATED},
sightings AS (SELECT route, dedup_key, collector_id, min(us) AS us FROM accepted GROUP BY ALL)
SELECT a.collector_id AS collector_a, b.collector_id AS collector_b, count(*) AS n_shared,
    count(*) FILTER (a.us < b.us) AS n_a_first, count(*) FILTER (a.us > b.us) AS n_b_first,
    count(*) FILTER (a.us = b.us) AS n_tied,
    list_sort(list(b.us - a.us))[(count(*) + 1) // 2] / 1e3 AS median_lead_ms
FROM sightings a JOIN sightings b USING (route, dedup_key)
WHERE a.collector_id < b.collector_id GROUP BY 1, 2"""

SEQUENCE_REGRESSIONS = """WITH ids AS (
    SELECT 'aggTrade' AS stream_type, seq, symbol, agg_trade_id AS venue_id FROM trade_ticks
    UNION ALL SELECT 'bookTicker', seq, symbol, update_id FROM quote_ticks)
SELECT *, lag(seq) OVER w AS previous_seq, lag(venue_id) OVER w AS previous_id,
    previous_id - venue_id AS fell_by
FROM ids WINDOW w AS (PARTITION BY stream_type, symbol ORDER BY seq) QUALIFY fell_by > 0"""

_LATENESS_QUERY = """
SELECT seq, symbol, agg_trade_id,
    max(trade_time_ms) FILTER (trade_time_ms * 1000 <= epoch_us(arrived_at) + 60000000)
        OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - trade_time_ms
        AS behind_ms,
    seq > min(seq) OVER (PARTITION BY symbol, agg_trade_id) AS is_repeat
FROM trade_ticks"""
LATE_TRADES = f"{_LATENESS_QUERY} QUALIFY behind_ms > 600000"

TRADE_ID_GAPS = f"""WITH {TRADES}
SELECT symbol, lag(agg_trade_id) OVER w + 1 AS gap_start, agg_trade_id - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_missing, lag(trade_time) OVER w AS time_before,
    trade_time AS time_after
FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY agg_trade_id) QUALIFY n_missing > 0"""


def _conflicts_query(
    table: str, stream_type: str, id_column: str, content_columns: str
) -> str:
    columns = sorted(content_columns.split())
    diff_exprs = ", ".join(
        f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in columns
    )
    return f"""
SELECT '{stream_type}' AS stream_type, symbol, {id_column} AS venue_id, count(*) AS n_copies,
    count(DISTINCT content) AS n_versions, min(seq) AS first_seq,
    min(seq) FILTER (content <> original) AS conflict_seq,
    concat_ws(',', {diff_exprs}) AS differing_fields
FROM (
    SELECT *, ({", ".join(columns)}) AS content,
        first(content) OVER (PARTITION BY symbol, {id_column} ORDER BY seq) AS original
    FROM {table})
GROUP BY symbol, {id_column} HAVING n_versions > 1"""


_TRADE_CONTENT_COLUMNS = """event_type event_time_ms price quantity first_trade_id last_trade_id
    trade_time_ms is_buyer_maker"""
DUPLICATE_CONFLICTS = f"""{_conflicts_query("trade_ticks", "aggTrade", "agg_trade_id", _TRADE_CONTENT_COLUMNS)}
UNION ALL
{_conflicts_query("quote_ticks", "bookTicker", "update_id", "bid_price bid_qty ask_price ask_qty")}"""

INGEST_LAG_HOURLY = f"""WITH hours AS (
    SELECT source, {hour_key("epoch_us(ingested_at)")} AS hour_key, count(*) AS n,
        list_sort(list((epoch_us(occurred_at) - epoch_us(ingested_at)) / 1e3)) AS lags
    FROM landed_events
    WHERE event_type = 'aggTrade' AND source IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1, 2)
SELECT source, hour_key, n AS n_events, lags[1] AS min_lag_ms, lags[(n + 99) // 100] AS p01_lag_ms,
    lags[(n + 19) // 20] AS p05_lag_ms, lags[(n + 1) // 2] AS p50_lag_ms, lags[n] AS max_lag_ms
FROM hours"""

LAG_BASELINE_CLIPPING = """WITH RECURSIVE passes AS (
    SELECT symbol, count(*) AS n_rows, 0 AS n_rounds,
        list((epoch_us(arrived_at) - trade_time_ms * 1000)::DOUBLE) AS kept
    FROM trade_ticks GROUP BY symbol
    UNION ALL
    SELECT symbol, n_rows, n_rounds + 1, inside FROM (
        SELECT *, [delay FOR delay IN kept IF abs(delay - mean) <= reach] AS inside FROM (
            SELECT *, list_avg(kept) AS mean, 3.000000000003 * list_stddev_pop(kept) AS reach
            FROM passes WHERE n_rounds < 20))
    WHERE len(inside) < len(kept))
SELECT symbol, n_rows, len(kept) AS n_kept, n_rounds, list_avg(kept) / 1e3 AS mean_ms,
    list_stddev_pop(kept) / 1e3 AS deviation_ms
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY symbol)"""

_CANDIDATE_DELAYS = "(SELECT unnest([1, 10, 60, 600, 3600, 21600, 86400]) AS seconds)"

WATERMARK_SIZING = f"""WITH late AS ({_LATENESS_QUERY})
SELECT seconds AS delay_s, count(*) FILTER (NOT is_repeat) AS n_lost,
    count(*) FILTER (is_repeat) AS n_replays_dropped,
    n_lost / (SELECT count(*) FROM trade_ticks) AS lost_share
FROM {_CANDIDATE_DELAYS} LEFT JOIN late ON behind_ms > seconds * 1000 GROUP BY seconds"""

REPLAY_HORIZONS = f"""WITH copies AS (
    SELECT 'aggTrade' AS stream_type, symbol, agg_trade_id AS id, seq, arrived_at FROM trade_ticks
    UNION ALL SELECT 'bookTicker', symbol, update_id, seq, arrived_at FROM quote_ticks),
aged AS (
    SELECT stream_type, row_number() OVER w > 1 AS is_replay,
        epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER w) AS age
    FROM copies WINDOW w AS (PARTITION BY stream_type, symbol, id ORDER BY seq))
SELECT stream_type, seconds AS memory_s, count(*) FILTER (is_replay) AS n_replays,
    count(*) FILTER (age > seconds * 1000000::BIGINT) AS n_missed
FROM (SELECT *, unnest((SELECT list(seconds) FROM {_CANDIDATE_DELAYS})) AS seconds FROM aged)
GROUP BY 1, 2"""

COLLECTOR_CONTRIBUTIONS = f"""WITH {VALIDATED},
sightings AS (
    SELECT collector_id, count(*) OVER event AS n_collectors,
        row_number() OVER (event ORDER BY min(us), collector_id) AS place
    FROM accepted GROUP BY route, dedup_key, collector_id
    WINDOW event AS (PARTITION BY route, dedup_key))
SELECT collector_id, count(*) AS n_events, count(*) FILTER (n_collectors = 1) AS n_sole,
    count(*) FILTER (n_collectors > 1 AND place = 1) AS n_first
FROM sightings GROUP BY ALL"""

COLLECTOR_CLOCK_OFFSETS = f"""WITH {VALIDATED},
floors AS (
    SELECT collector_id, {period("us", 3600)} AS hour_start, count(*) AS n_trades,
        list_sort(list(us - event_time_ms * 1000))[(count(*) + 19) // 20] AS quick
    FROM accepted WHERE route = 'aggTrade' GROUP BY 1, 2),
fleet AS (
    SELECT hour_start, list_sort(list(quick))[(count(*) + 1) // 2] AS usual FROM floors GROUP BY 1)
SELECT collector_id, hour_start, n_trades, quick / 1e3 AS floor_ms,
    (quick - usual) / 1e3 AS offset_ms
FROM floors JOIN fleet USING (hour_start)"""

FILL_RANGE_BREAKS = f"""WITH {TRADES}
SELECT t.symbol, t.agg_trade_id, t.first_trade_id, t.last_trade_id, p.last_trade_id AS fill_before,
    CASE WHEN t.first_trade_id > t.last_trade_id THEN 'reversed'
        WHEN t.first_trade_id <= p.last_trade_id THEN 'overlap'
        WHEN t.first_trade_id > p.last_trade_id + 1 THEN 'hole' END AS problem
FROM trades t LEFT JOIN trades p ON p.symbol = t.symbol AND p.agg_trade_id + 1 = t.agg_trade_id
    AND p.first_trade_id <= p.last_trade_id
WHERE problem IS NOT NULL"""

UNLISTED_SYMBOLS = """WITH unlisted AS (
    SELECT symbol, count(agg_trade_id) AS n_trade_rows, count(update_id) AS n_quote_rows,
        make_timestamp(epoch_us(min(arrived_at))) AS first_seen_at,
        make_timestamp(epoch_us(max(arrived_at))) AS last_seen_at, trim(symbol, ' \t\r\n') AS text
    FROM (FROM trade_ticks UNION ALL BY NAME FROM quote_ticks)
    WHERE symbol NOT IN (SELECT symbol FROM instruments) GROUP BY symbol),
cuts AS (SELECT symbol AS listed, unnest(range(length(symbol) + 1)) AS i FROM instruments)
SELECT * EXCLUDE (text), (
    SELECT first(listed ORDER BY listed <> text, listed) FROM cuts
    WHERE left(listed, i) = left(text, i) AND (substr(listed, i + 1) = substr(text, i + 2)
        OR substr(listed, i + 2) IN (substr(text, i + 1), substr(text, i + 2)))) AS suggestion
FROM unlisted"""


def _places(column: str) -> str:
    return f"length(rtrim(split_part({column}::VARCHAR, '.', 2), '0'))::INT"


_PRECISION_CTES = f"""{TRADES},
grids AS (
    SELECT symbol, (99 * count(*) + 99) // 100 AS place,
        list_sort(list({_places("price")}))[place] AS price_places,
        list_sort(list({_places("quantity")}))[place] AS quantity_places
    FROM trades GROUP BY symbol),
gridded AS (
    SELECT *, {_places("price")} > price_places AS finer_price,
        {_places("quantity")} > quantity_places AS finer_quantity
    FROM trades JOIN grids USING (symbol))"""

OFF_GRID_TRADES = (
    f"WITH {_PRECISION_CTES} SELECT * FROM gridded WHERE finer_price OR finer_quantity"
)

SYMBOL_PRECISIONS = f"""WITH {_PRECISION_CTES}
SELECT symbol, count(*) AS n_trades, price_places, count(*) FILTER (finer_price) AS n_finer_price,
    quantity_places, count(*) FILTER (finer_quantity) AS n_finer_quantity
FROM gridded GROUP BY ALL"""
