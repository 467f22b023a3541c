"""DuckDB reference queries for the surveillance plans."""

from tickloom.plans.feed_quality_sql import OFF_GRID_TRADES
from tickloom.plans.shared_sql import ALL_QUOTES, QUOTES, TRADES


def _trade_runs_cte(continues_run: str) -> str:
    return f"""{TRADES},
marked AS (
    SELECT *, NOT coalesce({continues_run}, false) AS opens
    FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY agg_trade_id)),
runs AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS run
    FROM marked)"""


_SAME_ORDER = """agg_trade_id = lag(agg_trade_id) OVER w + 1
        AND trade_time_ms = lag(trade_time_ms) OVER w
        AND is_buyer_maker = lag(is_buyer_maker) OVER w"""
TAKER_SWEEPS = f"""WITH {_trade_runs_cte(_SAME_ORDER)}
SELECT symbol, min(agg_trade_id) AS first_id, max(agg_trade_id) AS last_id, trade_time,
    is_buyer_maker, count(DISTINCT price) AS n_levels, sum(quantity) AS volume,
    sum(notional) AS notional,
    (arg_max(price, agg_trade_id) - arg_min(price, agg_trade_id))::DECIMAL(19,8) AS price_move
FROM runs GROUP BY symbol, run, trade_time, is_buyer_maker HAVING n_levels > 1"""

_QUICK_REVERSAL = """quantity = lag(quantity) OVER w
        AND is_buyer_maker <> lag(is_buyer_maker) OVER w
        AND trade_time_ms - lag(trade_time_ms) OVER w BETWEEN 0 AND 10000"""
PING_PONG_TRADES = f"""WITH {_trade_runs_cte(_QUICK_REVERSAL)}
SELECT symbol, min(agg_trade_id) AS first_id, max(agg_trade_id) AS last_id, count(*) AS n_trades,
    quantity, min(trade_time) AS started_at, max(trade_time) AS ended_at, sum(notional) AS notional
FROM runs GROUP BY symbol, run, quantity HAVING n_trades >= 4"""

# Query template: format it with `order`, the ORDER BY expression that sequences the trades.
SPIKES_IN_TRADES = """WITH recent AS (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY symbol ORDER BY {order} ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING
    )) AS past
    FROM trades)
SELECT symbol, agg_trade_id, trade_time, price, past[6] AS median_price,
    (price - median_price)::DOUBLE / median_price::DOUBLE AS deviation
FROM recent
WHERE len(past) = 11 AND abs(price - past[6])::DECIMAL(25,8) * 100 > past[6]::DECIMAL(25,8) * 3"""
PRICE_SPIKES = (
    f"WITH {TRADES} SELECT * FROM ({SPIKES_IN_TRADES.format(order='agg_trade_id')})"
)

TRADES_OUTSIDE_QUOTES = f"""WITH {TRADES}, {QUOTES},
slots AS (SELECT *, us // 5000000 + unnest([-1, 0, 1]) AS slot FROM trades)
SELECT t.symbol, agg_trade_id, price, count(*) AS n_quotes, min(bid_price) AS lowest_bid,
    max(ask_price) AS highest_ask,
    (price - if(price < lowest_bid, lowest_bid, highest_ask))::DECIMAL(19,8) AS excess
FROM slots t JOIN quotes q
    ON t.symbol = q.symbol AND slot = q.us // 5000000 AND abs(t.us - q.us) <= 5000000
GROUP BY 1, 2, 3 HAVING price < lowest_bid OR price > highest_ask"""

PRICE_RAMP_REVERSALS = f"""WITH {TRADES},
placed AS (SELECT *, unnest([-8, -7, -6, -5, -4, -3, 0, 3, 4, 5, 6, 7, 8]) AS distance FROM trades),
spans AS (
    SELECT symbol, trade_time_ms // 300000 - distance AS p, sign(distance) AS side,
        list_sort(list(price))[(count(*) + 1) // 2] AS price, sum(quantity) AS volume
    FROM placed GROUP BY 1, 2, 3)
SELECT symbol, make_timestamp(p * 300000000) AS period_start, b.price AS before_price,
    k.price AS peak_price, a.price AS after_price, b.volume AS before_volume,
    k.volume AS peak_volume
FROM spans b JOIN spans k USING (symbol, p) JOIN spans a USING (symbol, p)
WHERE b.side = -1 AND k.side = 0 AND a.side = 1
    AND k.price >= 1.05 * greatest(b.price, a.price)::DECIMAL(25,8)"""

CROSSED_QUOTE_EPISODES = f"""WITH {ALL_QUOTES},
ended AS (
    SELECT *, min(update_id) FILTER (spread >= 0) OVER later AS sound_id,
        arg_min(us, update_id) FILTER (spread >= 0) OVER later AS sound_us
    FROM all_quotes WINDOW later AS (PARTITION BY symbol ORDER BY update_id DESC))
SELECT symbol, min(update_id) AS first_update_id, max(update_id) AS last_update_id,
    count(*) AS n_quotes, min(spread) AS worst_spread,
    make_timestamp(arg_min(us, update_id)) AS started_at, make_timestamp(sound_us) AS recovered_at
FROM ended WHERE spread < 0 GROUP BY symbol, sound_id, sound_us"""

QUOTE_BURSTS = f"""WITH {TRADES}, {ALL_QUOTES},
quoted AS (SELECT symbol, us // 60000000 AS m, count(*) AS n_quotes FROM all_quotes GROUP BY ALL),
traded AS (SELECT symbol, us // 60000000 AS m, count(*) AS n FROM trades GROUP BY ALL)
SELECT symbol, make_timestamp(m * 60000000) AS minute_start, n_quotes,
    (sum(n_quotes) OVER (w RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING))::BIGINT AS n_before,
    coalesce(n, 0) AS n_trades, 30 * n_quotes / n_before AS burst_ratio
FROM quoted LEFT JOIN traded USING (symbol, m) WINDOW w AS (PARTITION BY symbol ORDER BY m)
QUALIFY m >= min(m) OVER w + 30 AND n_quotes >= 10 AND 6 * n_quotes >= n_before"""

SURVEILLANCE_CASES = f"""WITH findings AS (
    SELECT symbol, trade_time AS found_at, 'spike' AS kind FROM ({PRICE_SPIKES})
    UNION ALL SELECT symbol, started_at, 'wash' FROM ({PING_PONG_TRADES})
    UNION ALL SELECT symbol, period_start, 'ramp' FROM ({PRICE_RAMP_REVERSALS})
    UNION ALL SELECT symbol, minute_start, 'burst' FROM ({QUOTE_BURSTS}))
SELECT symbol, date_trunc('hour', found_at) AS hour_start,
    count(*) FILTER (kind = 'spike') AS n_spikes, count(*) FILTER (kind = 'wash') AS n_wash_runs,
    count(*) FILTER (kind = 'ramp') AS n_ramps, count(*) FILTER (kind = 'burst') AS n_bursts,
    min(found_at) AS first_at, max(found_at) AS last_at, count(DISTINCT kind)::INT AS n_rules
FROM findings GROUP BY 1, 2 HAVING n_rules >= 2"""

SURVEILLANCE_RULE_QUALITY = f"""WITH {_trade_runs_cte(_QUICK_REVERSAL)},
flagged AS (
    SELECT symbol, agg_trade_id, 'price_spike' AS "rule" FROM ({PRICE_SPIKES})
    UNION ALL SELECT symbol, agg_trade_id, 'outside_quotes' FROM ({TRADES_OUTSIDE_QUOTES})
    UNION ALL SELECT symbol, agg_trade_id, 'off_grid' FROM ({OFF_GRID_TRADES})
    UNION ALL SELECT symbol, agg_trade_id, 'wash_trade' FROM runs
        QUALIFY count(*) OVER (PARTITION BY symbol, run) >= 4),
verdicts AS (
    SELECT symbol, agg_trade_id, last(is_suspicious ORDER BY reviewed_at, review_id) AS verdict
    FROM trade_labels WHERE is_suspicious IS NOT NULL GROUP BY 1, 2)
SELECT "rule", count(agg_trade_id) AS n_flagged, count(verdict) AS n_judged,
    count(*) FILTER (verdict) AS n_confirmed, n_confirmed / nullif(n_judged, 0) AS "precision",
    n_confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE verdict) AS recall
FROM (VALUES ('price_spike'), ('outside_quotes'), ('off_grid'), ('wash_trade')) rules ("rule")
    LEFT JOIN flagged USING ("rule") LEFT JOIN verdicts USING (symbol, agg_trade_id) GROUP BY 1"""
