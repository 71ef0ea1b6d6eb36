WITH moves AS (
    SELECT *, row_number() OVER by_symbol AS n, coalesce(sign(price - lag(price) OVER by_symbol), 0) AS direction
    FROM (SELECT DISTINCT * FROM stock_ticks WHERE price IS NOT NULL)
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), runs AS (
    SELECT symbol, direction, min(n) AS opens, max(n) AS closes, arg_min(tick_id, n) AS first_tick_id,
        arg_max(price, n) AS price, max(event_time) AS end_time
    FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol, direction ORDER BY n) AS island FROM moves)
    GROUP BY symbol, direction, island
)
SELECT a.first_tick_id, a.symbol, a.price AS first_low, b.price AS middle_peak, c.price AS second_low,
    d.price AS end_price, d.end_time
FROM runs a
JOIN runs b ON b.symbol = a.symbol AND b.opens = a.closes + 1 AND b.direction = 1
JOIN runs c ON c.symbol = a.symbol AND c.opens = b.closes + 1 AND c.direction = -1
JOIN runs d ON d.symbol = a.symbol AND d.opens = c.closes + 1 AND d.direction = 1
WHERE a.direction = -1 AND abs(c.price - a.price) * 100 <= a.price AND d.price > b.price
