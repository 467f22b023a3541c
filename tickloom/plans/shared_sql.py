"""Common table expressions shared by the plans' DuckDB queries.

The queries favor readability over performance and share no code with the Spark jobs.
"""

# Trades and quotes, deduplicated by lowest seq. QUOTES keeps only two-sided, uncrossed quotes.
TRADES = """trades AS (
    SELECT *, make_timestamp(trade_time_ms * 1000) AS trade_time, epoch_us(arrived_at) AS us,
        price::DECIMAL(19,8) * quantity AS notional,
        count(*) OVER (PARTITION BY symbol, agg_trade_id) AS n_copies
    FROM trade_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1)"""
ALL_QUOTES = """all_quotes AS (
    SELECT *, epoch_us(arrived_at) AS us,
        ((bid_price::DECIMAL(20,8) + ask_price) * 0.5)::DECIMAL(22,9) AS mid,
        (ask_price::DECIMAL(19,8) - bid_price)::DECIMAL(19,8) AS spread,
        count(*) OVER (PARTITION BY symbol, update_id) AS n_copies
    FROM quote_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, update_id ORDER BY seq) = 1)"""
QUOTES = f"""{ALL_QUOTES},
quotes AS (SELECT * FROM all_quotes WHERE 0 < bid_price AND bid_price <= ask_price)"""

# Quotes that were current on arrival, excluding stale out-of-order updates.
CURRENT_QUOTES = f"""{QUOTES},
standing AS (
    SELECT * FROM quotes
    QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol ORDER BY us))"""

ROUTED = """parsed AS (
    SELECT *, epoch_us(arrived_at) AS us, CASE WHEN json_valid(raw) THEN raw::JSON END AS message
    FROM frames),
unwrapped AS (
    SELECT *, json_type(message, '$.stream') AS stream_kind,
        CASE WHEN stream_kind = 'VARCHAR' THEN json_extract_string(message, '$.stream')
            WHEN stream_kind IS NULL AND json_type(message) = 'OBJECT' THEN '' END AS stream_name,
        CASE WHEN contains(stream_name, '@') THEN string_split(stream_name, '@')[-1] END
            AS stream_type,
        CASE WHEN json_exists(message, '$.data') THEN json_extract(message, '$.data')
            ELSE message END AS payload
    FROM parsed),
routed AS (
    SELECT *, CASE
        WHEN message IS NULL THEN 'malformed_json'
        WHEN json_type(message) <> 'OBJECT' THEN 'not_an_object'
        WHEN stream_name IS NULL THEN 'bad_stream_name'
        WHEN coalesce(stream_type, '') NOT IN ('aggTrade', 'bookTicker') THEN 'unknown_stream_type'
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'payload_not_object'
        ELSE stream_type END AS route
    FROM unwrapped)"""

# Contract fields: stream type, wire key, field name, type, max integer digits and validation rule.
CONTRACT_FIELDS = """contract_fields(route, wire_key, field_name, kind, digits, code) AS (VALUES
    ('aggTrade', 'e', 'event_type', 'string', NULL, NULL),
    ('aggTrade', 'E', 'event_time_ms', 'bigint', NULL, 'implausible_ts'),
    ('aggTrade', 's', 'symbol', 'string', NULL, NULL),
    ('aggTrade', 'a', 'agg_trade_id', 'bigint', NULL, NULL),
    ('aggTrade', 'p', 'price', 'decimal', 10, 'not_positive'),
    ('aggTrade', 'q', 'quantity', 'decimal', 11, 'not_positive'),
    ('aggTrade', 'f', 'first_trade_id', 'bigint', NULL, NULL),
    ('aggTrade', 'l', 'last_trade_id', 'bigint', NULL, NULL),
    ('aggTrade', 'T', 'trade_time_ms', 'bigint', NULL, 'implausible_ts'),
    ('aggTrade', 'm', 'is_buyer_maker', 'boolean', NULL, NULL),
    ('bookTicker', 'u', 'update_id', 'bigint', NULL, NULL),
    ('bookTicker', 's', 'symbol', 'string', NULL, NULL),
    ('bookTicker', 'b', 'bid_price', 'decimal', 10, 'negative'),
    ('bookTicker', 'B', 'bid_qty', 'decimal', 11, 'negative'),
    ('bookTicker', 'a', 'ask_price', 'decimal', 10, 'negative'),
    ('bookTicker', 'A', 'ask_qty', 'decimal', 11, 'negative'))"""


def upper(text: str) -> str:
    """Return SQL to uppercase text, expanding the sharp s, which DuckDB's 1:1 mapping does not."""
    return f"upper(replace({text}, 'ß', 'ss'))"


def period(micros: str, seconds: int | str) -> str:
    return f"make_timestamp({micros} // ({seconds} * 1000000::BIGINT) * {seconds} * 1000000)"


def hour_key(micros: str) -> str:
    return f"strftime(make_timestamp({micros}), '%Y-%m-%dT%H')"


def _field_aggregate_sql(name: str, sql_type: str, value: str = "number") -> str:
    return f"max({value}) FILTER (field_name = '{name}' AND outcome = 'ok')::{sql_type} AS {name}"


# Casts and validates the payloads in `routed(seq, route, payload)`, using one row per field.
CHECKED = rf"""{CONTRACT_FIELDS},
found AS (
    SELECT seq, contract_fields.*,
        CASE WHEN json_exists(payload, '$.' || wire_key) THEN 'wire'
            WHEN json_exists(payload, '$.' || field_name) THEN 'long' ELSE 'absent' END AS spelling,
        '$.' || if(spelling = 'wire', wire_key, field_name) AS path,
        json_type(payload, path) AS json_kind, json_extract_string(payload, path) AS text
    FROM routed JOIN contract_fields USING (route)),
converted AS (
    SELECT *, json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        CASE WHEN kind = 'boolean' AND NOT is_number OR json_kind = 'BOOLEAN'
            THEN (lower(text) IN ('true', 't', 'yes', 'y', 'on', '1'))::INT
            ELSE TRY_CAST(trim(text) AS DECIMAL(38,18)) END AS number,
        CASE WHEN json_kind IN ('NULL', 'ARRAY', 'OBJECT') THEN false
            WHEN kind = 'string' THEN json_kind = 'VARCHAR'
            WHEN json_kind = 'BOOLEAN' THEN kind <> 'decimal'
            WHEN kind = 'boolean' THEN if(is_number, coalesce(number IN (0, 1), false),
                lower(text) IN ('true', 't', 'yes', 'y', 'on', '1',
                    'false', 'f', 'no', 'n', 'off', '0'))
            WHEN is_number THEN kind = 'decimal' OR coalesce(number = trunc(number), true)
            WHEN kind = 'bigint' THEN regexp_full_match(text, ' *[+-]?\d+(\.0+)? *')
            ELSE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        END AS converts,
        CASE kind WHEN 'bigint' THEN TRY_CAST(number AS BIGINT) IS NOT NULL
            WHEN 'decimal' THEN number = round(number, 8) AND abs(trunc(number)) < pow(10, digits)
            ELSE true END AS fits
    FROM found),
outcomes AS (
    SELECT *, CASE WHEN spelling = 'absent' THEN 'missing' WHEN NOT converts THEN 'type'
            WHEN fits THEN 'ok' ELSE 'numeric_out_of_contract' END AS outcome,
        CASE WHEN outcome <> 'ok' THEN outcome
            WHEN code = 'not_positive' AND number <= 0 OR code = 'negative' AND number < 0
                OR code = 'implausible_ts' AND number NOT BETWEEN 1500000000000 AND 4000000000000
            THEN code END || ':' || field_name AS reason
    FROM converted),
typed AS (
    SELECT seq, string_agg(reason, ',' ORDER BY reason) AS field_reasons,
        {_field_aggregate_sql("event_type", "VARCHAR", "text")}, {_field_aggregate_sql("symbol", "VARCHAR", upper("text"))},
        {_field_aggregate_sql("event_time_ms", "BIGINT")}, {_field_aggregate_sql("agg_trade_id", "BIGINT")},
        {_field_aggregate_sql("price", "DECIMAL(18,8)")}, {_field_aggregate_sql("quantity", "DECIMAL(19,8)")},
        {_field_aggregate_sql("first_trade_id", "BIGINT")}, {_field_aggregate_sql("last_trade_id", "BIGINT")},
        {_field_aggregate_sql("trade_time_ms", "BIGINT")}, {_field_aggregate_sql("is_buyer_maker", "BOOLEAN")},
        {_field_aggregate_sql("update_id", "BIGINT")},
        {_field_aggregate_sql("bid_price", "DECIMAL(18,8)")}, {_field_aggregate_sql("bid_qty", "DECIMAL(19,8)")},
        {_field_aggregate_sql("ask_price", "DECIMAL(18,8)")}, {_field_aggregate_sql("ask_qty", "DECIMAL(19,8)")}
    FROM outcomes GROUP BY seq),
checked AS (
    SELECT *, if(route IN ('aggTrade', 'bookTicker'), field_reasons, route) AS reasons,
        coalesce(agg_trade_id, update_id) AS venue_id, symbol || ':' || venue_id AS dedup_key,
        price::DECIMAL(19,8) * quantity AS notional
    FROM routed LEFT JOIN typed USING (seq)),
accepted AS (SELECT * FROM checked WHERE reasons IS NULL)"""

VALIDATED = f"{ROUTED},\n{CHECKED}"

ENVELOPES = f"""{VALIDATED},
envelopes AS (
    SELECT seq, route AS event_type, sha256(route || '|' || dedup_key || '|1.0.0') AS event_id,
        '1.0.0' AS schema_version, 'market-feed' AS source, symbol AS partition_key,
        make_timestamp(coalesce(trade_time_ms * 1000, us)) AS occurred_at,
        make_timestamp(us) AS ingested_at, payload::VARCHAR AS payload
    FROM accepted WHERE length(symbol) <= 256)"""
