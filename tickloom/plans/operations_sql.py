"""DuckDB reference queries for the log plans with exact results."""

from tickloom.plans.shared_sql import period


def _json_value_sql(
    key: str, json_types: str = "'VARCHAR'", sql_type: str = "VARCHAR"
) -> str:
    json_args = f"line, '$.{key}'"
    expr = f"if(json_type({json_args}) IN ({json_types}), json_extract_string({json_args}), NULL)"
    return f"TRY_CAST({expr} AS {sql_type})"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_LOG_LINES_CTE = rf"""shipped AS (
    SELECT DISTINCT line_id, collector_id, if(json_valid(log_line), log_line, NULL) AS line
    FROM service_logs),
lines AS (
    SELECT line_id, collector_id,
        make_timestamp(epoch_us({_json_value_sql("timestamp", sql_type="TIMESTAMPTZ")})) AS logged_at,
        {_json_value_sql("level")} AS log_level, {_json_value_sql("message")} AS message,
        nullif({_json_value_sql("correlation_id")}, '-') AS correlation_id, {_json_value_sql("error")} AS error,
        {_json_value_sql("processed", _JSON_INTEGER_TYPES, "BIGINT")} AS processed,
        {_json_value_sql("failed", _JSON_INTEGER_TYPES, "BIGINT")} AS failed,
        {_json_value_sql("attempt", _JSON_INTEGER_TYPES, "BIGINT")} AS attempt,
        {_json_value_sql("delay_seconds", _JSON_INTEGER_TYPES + ", 'DOUBLE'", "DOUBLE")} AS delay_seconds
    FROM shipped
    WHERE logged_at IS NOT NULL AND message IS NOT NULL AND regexp_full_match(
        {_json_value_sql("timestamp")}, '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-][\d:]+)')),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY logged_at, line_id) AS place,
        message IN ('connection closed, reconnecting', 'unexpected websocket error') AS is_drop
    FROM lines WHERE correlation_id IS NOT NULL)"""

SERVICE_LOGS_LOAD = f"WITH {_LOG_LINES_CTE} SELECT * FROM lines"

RUN_SUMMARIES = f"""WITH {_LOG_LINES_CTE}
SELECT correlation_id, arg_min(collector_id, place) AS collector_id, min(logged_at) AS started_at,
    max(logged_at) AS ended_at, count(*) AS n_lines,
    coalesce(max(processed) FILTER (message = 'heartbeat'), 0) AS processed,
    count(*) FILTER (message = 'validation failed') AS n_invalid,
    count(*) FILTER (is_drop) AS n_drops, bool_or(message = 'shutdown requested') AS clean_stop,
    arg_max(error, place) FILTER (error IS NOT NULL) AS last_error
FROM runs GROUP BY correlation_id"""

CONNECTION_OUTAGES = f"""WITH {_LOG_LINES_CTE},
ended AS (
    SELECT *, min(place) FILTER (message = 'websocket connected') OVER later AS up_place,
        min(logged_at) FILTER (message = 'websocket connected') OVER later AS up_at
    FROM runs WINDOW later AS (PARTITION BY correlation_id ORDER BY place DESC))
SELECT correlation_id, arg_min(line_id, place) AS first_line_id, min(logged_at) AS down_at, up_at,
    (epoch_us(up_at) - epoch_us(min(logged_at))) / 1e6 AS down_s, count(*) AS n_attempts,
    count(*) FILTER (attempt IS NULL
        OR delay_seconds IS DISTINCT FROM least(pow(2, attempt - 1), 60)) AS n_off_policy
FROM ended WHERE is_drop GROUP BY correlation_id, up_place, up_at"""

HEARTBEAT_THROUGHPUT = f"""WITH {_LOG_LINES_CTE},
steps AS (
    SELECT collector_id, epoch_us(logged_at) AS us,
        processed - lag(processed) OVER w AS more_processed,
        failed - lag(failed) OVER w AS more_failed, us - epoch_us(lag(logged_at) OVER w) AS elapsed
    FROM runs WHERE message = 'heartbeat' AND processed IS NOT NULL AND failed IS NOT NULL
    WINDOW w AS (PARTITION BY correlation_id ORDER BY place))
SELECT collector_id, {period("us", 3600)} AS hour_start, count(*) AS n_steps,
    sum(more_processed)::BIGINT AS n_processed, sum(more_failed)::BIGINT AS n_failed,
    sum(elapsed) / 1e6 AS elapsed_s, n_processed / nullif(elapsed_s, 0) AS per_second
FROM steps WHERE more_processed >= 0 AND more_failed >= 0 GROUP BY 1, 2"""
