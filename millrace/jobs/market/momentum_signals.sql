SELECT tick_id, symbol, event_time,
    avg(price) OVER (PARTITION BY symbol ORDER BY event_time, tick_id ROWS 19 PRECEDING) AS sma_20,
    (volume - avg(volume) OVER by_symbol) / nullif(stddev_samp(volume) OVER by_symbol, 0) AS volume_z,
    (price / nullif(sma_20, 0) - 1) * tanh(volume_z) AS signal
FROM (SELECT DISTINCT * FROM stock_ticks WHERE price IS NOT NULL AND volume IS NOT NULL)
WINDOW by_symbol AS (PARTITION BY symbol)
