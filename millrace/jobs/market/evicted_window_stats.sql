WITH windowed AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
    FROM stock_ticks
    WHERE price IS NOT NULL
), judged AS (
    SELECT symbol, window_start, price, [
        row_number() OVER backwards <= 3,
        first(event_time) OVER backwards - event_time < INTERVAL 1 MINUTE,
        abs(first(price) OVER backwards - price) > 0.10
    ] AS verdicts
    FROM windowed
    WINDOW backwards AS (PARTITION BY symbol, window_start ORDER BY event_time DESC, tick_id DESC)
)
SELECT symbol, window_start, evictor, count(*) AS kept_count, avg(price) AS mean_price
FROM (SELECT *, unnest(['count', 'time', 'delta']) AS evictor, unnest(verdicts) AS kept FROM judged)
WHERE kept
GROUP BY ALL
