WITH ticks AS (
    SELECT symbol, event_time, max(tick_id) AS tick_id, arg_max(price, tick_id) AS price
    FROM stock_ticks
    WHERE price IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT symbol, min(event_time) AS opens, max(event_time) AS closes
    FROM ticks
    GROUP BY symbol, event_time::DATE
), grid AS (
    SELECT symbol, opens, unnest(generate_series(opens::DATE::TIMESTAMP, closes, INTERVAL 5 MINUTE)) AS grid_time
    FROM days
)
SELECT grid.symbol, grid_time, tick_id, price, grid_time >= event_time + INTERVAL 5 MINUTE AS is_stale
FROM grid ASOF JOIN ticks ON grid.symbol = ticks.symbol AND grid_time >= event_time
WHERE grid_time >= opens
