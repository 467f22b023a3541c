"""DuckDB reference queries for the market plans."""

from tickloom.plans.shared_sql import QUOTES, CURRENT_QUOTES, TRADES, period

_SIGNED_QUANTITY = "if(is_buyer_maker, -quantity, quantity)"
_CLOSE_PRICE = "last(price ORDER BY trade_time_ms, agg_trade_id)"


def _closing_quotes_cte(period_seconds: int) -> str:
    return f"""{QUOTES},
closes AS (
    SELECT symbol, {period("us", period_seconds)} AS start, bid_price, ask_price, mid FROM quotes
    QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol, start)),
returns AS (
    SELECT now.symbol, now.start, ln(now.mid::DOUBLE / past.mid::DOUBLE) AS r
    FROM closes now JOIN closes past
        ON now.symbol = past.symbol AND now.start = past.start + INTERVAL {period_seconds} SECOND)"""


TRADE_BARS = f"""WITH {TRADES},
widened AS (SELECT *, unnest([60, 3600, 86400]) AS width_s FROM trades)
SELECT symbol, width_s, {period("trade_time_ms * 1000", "width_s")} AS bar_start,
    first(price ORDER BY trade_time_ms, agg_trade_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, {_CLOSE_PRICE} AS close_price, count(*) AS n_trades, sum(quantity) AS volume,
    sum(if(is_buyer_maker, 0, quantity)) AS buy_volume, sum(notional) AS notional,
    sum(notional)::DOUBLE / sum(quantity)::DOUBLE AS vwap
FROM widened GROUP BY 1, 2, 3"""

EQUAL_VOLUME_BARS = f"""WITH {TRADES},
sized AS (
    SELECT *, trade_time::DATE AS trade_date, (quantity * 100000000)::HUGEINT AS units FROM trades),
numbered AS (
    SELECT *, 50 * (sum(units) OVER (same_day ORDER BY trade_time_ms, agg_trade_id) - units)
        // sum(units) OVER same_day AS bar
    FROM sized WINDOW same_day AS (PARTITION BY symbol, trade_date))
SELECT symbol, trade_date, bar::INT AS bar_no, count(*) AS n_trades, sum(quantity) AS volume,
    max(trade_time) AS ended_at, {_CLOSE_PRICE} AS close_price, sum({_SIGNED_QUANTITY}) AS net_volume
FROM numbered GROUP BY 1, 2, 3"""

ROLLING_VWAP = f"""WITH {TRADES}
SELECT symbol, agg_trade_id, trade_time_ms, count(*) OVER w AS n_trades,
    sum(quantity) OVER w AS volume, (sum(notional) OVER w)::DOUBLE / volume::DOUBLE AS vwap,
    max(price) OVER w AS high_price, min(price) OVER w AS low_price
FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY trade_time_ms RANGE 299999 PRECEDING)"""

LARGEST_TRADES = f"""WITH {TRADES}
SELECT symbol, trade_time::DATE AS trade_date,
    (row_number() OVER (same_day ORDER BY notional DESC, agg_trade_id))::INT AS size_rank,
    agg_trade_id, trade_time, is_buyer_maker, notional,
    notional::DOUBLE / (sum(notional) OVER same_day)::DOUBLE AS day_share
FROM trades WINDOW same_day AS (PARTITION BY symbol, trade_time::DATE) QUALIFY size_rank <= 10"""

PRICE_IMPACT_FIT = f"""WITH {TRADES},
minutes AS (
    SELECT symbol, trade_time_ms // 60000 AS m, {_CLOSE_PRICE}::DOUBLE AS close,
        sum({_SIGNED_QUANTITY})::DOUBLE AS x
    FROM trades GROUP BY 1, 2),
observed AS (
    SELECT *, 10000 * ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY m)) AS y
    FROM minutes QUALIFY y IS NOT NULL)
SELECT symbol, count(*) AS n_minutes, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM observed GROUP BY symbol HAVING count(*) >= 10"""

QUOTE_SNAPSHOTS = f"""WITH {CURRENT_QUOTES},
grid AS (
    SELECT DISTINCT symbol, (us // 60000000 + unnest(range(17))) * 60000000 AS tick FROM quotes)
SELECT symbol, make_timestamp(tick) AS snapshot_at, update_id, bid_price, ask_price,
    mid AS mid_price, (tick - us) / 1e3 AS age_ms
FROM (SELECT q.*, tick FROM grid ASOF JOIN standing q ON grid.symbol = q.symbol AND tick >= us)
WHERE tick - us <= 900000000"""

TIME_WEIGHTED_SPREAD = f"""WITH {CURRENT_QUOTES},
spells AS (
    SELECT *, least(lead(us) OVER (PARTITION BY symbol ORDER BY us), us + 60000000) AS till
    FROM standing),
hours AS (SELECT *, (us // 3600000000 + unnest([0, 1])) * 3600000000 AS opens FROM spells),
shares AS (SELECT *, least(till, opens + 3600000000) - greatest(us, opens) AS stood FROM hours)
SELECT symbol, make_timestamp(opens) AS hour_start, sum(stood) / 1e6 AS covered_s,
    sum(10000 * spread::DOUBLE / mid::DOUBLE * stood) / sum(stood) AS spread_bps,
    sum((bid_qty + ask_qty)::DOUBLE * stood) / sum(stood) AS depth_qty
FROM shares WHERE stood > 0 GROUP BY 1, 2"""

ORDER_FLOW_IMBALANCE = f"""WITH {QUOTES},
steps AS (
    SELECT *, lag({{bid: bid_price, ask: ask_price, bids: bid_qty, asks: ask_qty}})
        OVER (PARTITION BY symbol ORDER BY update_id) AS was
    FROM quotes QUALIFY was IS NOT NULL)
SELECT symbol, {period("us", 60)} AS minute_start, count(*) AS n_steps,
    sum(if(bid_price >= was.bid, bid_qty, 0) - if(bid_price <= was.bid, was.bids, 0)
        - if(ask_price <= was.ask, ask_qty, 0) + if(ask_price >= was.ask, was.asks, 0)
    ) AS imbalance,
    count(*) FILTER (bid_price <> was.bid OR ask_price <> was.ask) AS n_price_changes
FROM steps GROUP BY 1, 2"""

TRADES_WITH_QUOTES = f"""WITH {TRADES}, {CURRENT_QUOTES}
SELECT t.symbol, agg_trade_id, price, update_id, bid_price, ask_price,
    (t.us - q.us) / 1e3 AS quote_age_ms,
    CASE WHEN update_id IS NULL THEN 'no_quote' WHEN price > ask_price THEN 'above_ask'
        WHEN price < bid_price THEN 'below_bid' WHEN price = ask_price THEN 'at_ask'
        WHEN price = bid_price THEN 'at_bid' ELSE 'inside' END AS placement
FROM trades t ASOF LEFT JOIN standing q ON t.symbol = q.symbol AND t.us >= q.us"""

EXECUTION_COSTS = f"""WITH {TRADES}, {CURRENT_QUOTES},
priced AS (
    SELECT t.symbol, t.us, notional::DOUBLE AS weight,
        if(is_buyer_maker, -20000, 20000) / now.mid::DOUBLE AS scale,
        (price - now.mid)::DOUBLE AS effective, (price - soon.mid)::DOUBLE AS realized
    FROM trades t ASOF JOIN standing now ON t.symbol = now.symbol AND t.us >= now.us
        ASOF JOIN standing soon ON t.symbol = soon.symbol AND t.us + 60000000 >= soon.us)
SELECT symbol, {period("us", 3600)} AS hour_start, count(*) AS n_trades,
    sum(weight * scale * effective) / sum(weight) AS effective_bps,
    sum(weight * scale * realized) / sum(weight) AS realized_bps
FROM priced GROUP BY 1, 2"""

REALIZED_VOLATILITY = f"""WITH {_closing_quotes_cte(60)},
peaks AS (
    SELECT symbol, {period("us", 3600)} AS hour_start, mid,
        max(mid) OVER (PARTITION BY symbol, hour_start ORDER BY update_id) AS peak
    FROM quotes),
falls AS (
    SELECT symbol, hour_start, max((peak - mid)::DOUBLE / peak::DOUBLE) AS max_drawdown
    FROM peaks GROUP BY ALL),
moves AS (
    SELECT symbol, date_trunc('hour', start) AS hour_start, count(*) AS n,
        sqrt(sum(r * r)) AS volatility
    FROM returns GROUP BY 1, 2)
SELECT symbol, hour_start, coalesce(n, 0) AS n_returns, volatility, max_drawdown
FROM falls LEFT JOIN moves USING (symbol, hour_start)"""

EWMA_VOLATILITY = f"""WITH RECURSIVE {TRADES},
returns AS MATERIALIZED (
    SELECT symbol, agg_trade_id, row_number() OVER w AS place,
        ln(price::DOUBLE / (lag(price) OVER w)::DOUBLE) AS r
    FROM trades WINDOW w AS (PARTITION BY symbol ORDER BY agg_trade_id)),
carried AS (
    SELECT *, r * r AS v, false AS is_shock FROM returns WHERE place = 2
    UNION ALL
    SELECT n.*, 0.94::DOUBLE * v + 0.06::DOUBLE * n.r * n.r, v > 0 AND n.r * n.r > 25 * v
    FROM carried c JOIN returns n ON n.symbol = c.symbol AND n.place = c.place + 1)
SELECT symbol, agg_trade_id, r AS log_return, sqrt(v) AS volatility, is_shock FROM carried"""

RETURN_CORRELATIONS = f"""WITH {_closing_quotes_cte(300)}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_periods,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM returns a JOIN returns b ON a.start = b.start AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 10"""

COMOVEMENT_GROUPS = f"""WITH RECURSIVE
strong AS (SELECT * FROM ({RETURN_CORRELATIONS}) WHERE correlation >= 0.7),
links(a, b) AS MATERIALIZED (
    SELECT symbol_a, symbol_b FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
reached AS (
    SELECT symbol, symbol AS other FROM quote_ticks
    UNION SELECT symbol, b FROM reached JOIN links ON other = a)
SELECT symbol, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE a = symbol) AS n_links
FROM reached GROUP BY symbol"""


def _conversions_cte(sell_price: str, buy_price: str) -> str:
    return f"""{_closing_quotes_cte(3600)},
books AS (SELECT * FROM closes JOIN instruments USING (symbol)),
conversions(hour_start, symbol, asset, target, rate) AS MATERIALIZED (
    SELECT start, symbol, base_asset, quote_asset, {sell_price}::DOUBLE FROM books
    UNION ALL SELECT start, symbol, quote_asset, base_asset, 1 / {buy_price}::DOUBLE FROM books)"""


ASSET_VALUATION = f"""WITH RECURSIVE {_conversions_cte("mid", "mid")},
assets AS (SELECT DISTINCT hour_start, asset FROM conversions),
walks AS (
    SELECT hour_start, asset, 0 AS hops FROM assets WHERE asset = 'UNDA'
    UNION
    SELECT c.hour_start, c.asset, hops + 1
    FROM walks w JOIN conversions c ON c.hour_start = w.hour_start AND c.target = w.asset
    WHERE hops < (SELECT count(*) FROM instruments)),
depths AS (SELECT hour_start, asset, min(hops) AS hops FROM walks GROUP BY ALL),
parents AS MATERIALIZED (
    SELECT c.* FROM conversions c
        JOIN depths d ON d.hour_start = c.hour_start AND d.asset = c.target
    WHERE c.asset <> 'UNDA'
    QUALIFY row_number() OVER (PARTITION BY c.hour_start, c.asset ORDER BY hops, symbol) = 1),
valued AS (
    SELECT hour_start, asset, 0 AS hops, NULL::VARCHAR AS via_symbol, 1::DOUBLE AS unit_value
    FROM assets WHERE asset = 'UNDA'
    UNION ALL
    SELECT p.hour_start, p.asset, hops + 1, symbol, unit_value * rate
    FROM valued v JOIN parents p ON p.hour_start = v.hour_start AND p.target = v.asset)
SELECT * FROM assets LEFT JOIN valued USING (hour_start, asset)"""

BEST_CONVERSION_RATES = f"""WITH RECURSIVE {_conversions_cte("bid_price", "ask_price")},
routes AS (
    SELECT hour_start, asset, rate, 1 AS steps FROM conversions WHERE target = 'UNDA'
    UNION ALL
    SELECT c.hour_start, c.asset, c.rate * r.rate, steps + 1
    FROM routes r JOIN conversions c ON c.hour_start = r.hour_start AND c.target = r.asset
    WHERE steps < 4)
SELECT hour_start, asset, max(rate) AS best_rate, max(rate) FILTER (steps = 1) AS direct_rate
FROM routes GROUP BY ALL"""

TRIANGULAR_MISPRICING = f"""WITH {_closing_quotes_cte(60)},
books AS (SELECT * FROM closes JOIN instruments USING (symbol) WHERE base_asset <> quote_asset)
SELECT d.symbol AS direct_symbol, x.symbol AS first_leg, y.symbol AS second_leg,
    d.start AS minute_start, d.mid AS direct_price, x.mid::DOUBLE * y.mid::DOUBLE AS implied_price,
    implied_price / d.mid::DOUBLE AS price_ratio
FROM books d JOIN books x ON x.start = d.start AND x.base_asset = d.base_asset
    JOIN books y ON y.start = d.start AND y.base_asset = x.quote_asset
        AND y.quote_asset = d.quote_asset"""
