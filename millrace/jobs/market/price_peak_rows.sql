WITH moves AS (
    SELECT *, row_number() OVER by_symbol AS n, coalesce(sign(price - lag(price) OVER by_symbol), 0) AS direction
    FROM (SELECT DISTINCT * FROM stock_ticks WHERE price IS NOT NULL)
    WINDOW by_symbol AS (PARTITION BY symbol ORDER BY event_time, tick_id)
), runs AS (
    SELECT symbol, direction, min(n) AS opens, max(n) AS closes
    FROM (SELECT *, n - row_number() OVER (PARTITION BY symbol, direction ORDER BY n) AS island FROM moves)
    GROUP BY symbol, direction, island
), peaks AS (
    SELECT rise.symbol, rise.opens, fall.closes,
        row_number() OVER (PARTITION BY rise.symbol ORDER BY rise.opens) AS match_number
    FROM runs rise
    JOIN runs fall ON fall.symbol = rise.symbol AND fall.opens = rise.closes + 1
    WHERE rise.direction = 1 AND fall.direction = -1
)
SELECT tick_id, m.symbol, price, CASE direction WHEN 1 THEN 'UP' ELSE 'DOWN' END AS classifier, match_number,
    (sum(coalesce(volume, 0)) OVER (PARTITION BY m.symbol, match_number ORDER BY n))::BIGINT AS running_volume,
    (sum(coalesce(volume, 0)) OVER (PARTITION BY m.symbol, match_number))::BIGINT AS final_volume
FROM moves m
JOIN peaks p ON p.symbol = m.symbol AND m.n BETWEEN p.opens AND p.closes
