WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER by_symbol AS n, coalesce(sign(price - lag(price) OVER by_symbol), 0) AS direction
    FROM (SELECT DISTINCT * FROM stock_ticks WHERE price IS NOT NULL)
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, direction ORDER BY n) AS island FROM moves
), ticks AS (
    SELECT *, max(n) OVER (PARTITION BY symbol, direction, island) AS run_end FROM islands
), candidates AS (
    SELECT opening.tick_id AS opening_tick_id, opening.symbol, fall.price AS start_price,
        bottom.price AS bottom_price, crest.price AS end_price, fall.event_time AS start_time,
        crest.event_time AS end_time, opening.n AS opens, crest.n AS closes
    FROM ticks opening
    JOIN ticks fall ON fall.symbol = opening.symbol AND fall.n = opening.n + 1 AND fall.direction = -1
    JOIN ticks bottom ON bottom.symbol = fall.symbol AND bottom.n = fall.run_end
    JOIN ticks rise ON rise.symbol = fall.symbol AND rise.n = fall.run_end + 1 AND rise.direction = 1
    JOIN ticks crest ON crest.symbol = rise.symbol AND crest.n = rise.run_end
), matches AS (
    (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY opens) = 1)
    UNION ALL
    (SELECT c.*
     FROM matches m
     JOIN candidates c ON c.symbol = m.symbol AND c.opens > m.closes
     QUALIFY row_number() OVER (PARTITION BY c.symbol ORDER BY c.opens) = 1)
)
SELECT * EXCLUDE (opens, closes), (end_price - bottom_price)::DECIMAL(18, 2) AS recovery_amount FROM matches
