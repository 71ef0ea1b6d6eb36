WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER by_symbol AS n, coalesce(sign(price - lag(price) OVER by_symbol), 0) AS direction
    FROM (SELECT DISTINCT * FROM stock_ticks WHERE price IS NOT NULL)
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, direction ORDER BY n) AS island FROM moves
), ticks AS (
    SELECT *, max(n) OVER (PARTITION BY symbol, direction, island) AS run_end FROM islands
), candidates AS (
    SELECT unnest(['past_last', 'to_next', 'to_last_down']) AS skip_rule,
        unnest([rise.n + 1, opening.n + 1, bottom.n]) AS resumes,
        opening.n AS opens, opening.tick_id AS opening_tick_id, opening.symbol,
        opening.price AS start_price, bottom.price AS bottom_price, rise.price AS end_price
    FROM ticks opening
    JOIN ticks fall ON fall.symbol = opening.symbol AND fall.n = opening.n + 1 AND fall.direction = -1
    JOIN ticks bottom ON bottom.symbol = fall.symbol AND bottom.n = fall.run_end
    JOIN ticks rise ON rise.symbol = fall.symbol AND rise.n = fall.run_end + 1 AND rise.direction = 1
), matches AS (
    (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY skip_rule, symbol ORDER BY opens) = 1)
    UNION ALL
    (SELECT c.*
     FROM matches m
     JOIN candidates c ON c.skip_rule = m.skip_rule AND c.symbol = m.symbol AND c.opens >= m.resumes
     QUALIFY row_number() OVER (PARTITION BY c.skip_rule, c.symbol ORDER BY c.opens) = 1)
)
SELECT skip_rule, opening_tick_id, symbol,
    row_number() OVER (PARTITION BY skip_rule, symbol ORDER BY opens) AS match_number,
    start_price, bottom_price, end_price
FROM matches
