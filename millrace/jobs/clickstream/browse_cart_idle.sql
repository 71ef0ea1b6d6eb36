WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS n
    FROM (
        SELECT DISTINCT session_id, event_id, event_time,
            CASE WHEN event_type <> 'idle' OR idle_seconds > 60 THEN event_type END AS kind
        FROM user_actions
        WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    )
), steps AS (
    SELECT *, n - row_number() OVER (PARTITION BY session_id, kind ORDER BY n) AS island FROM numbered
), browsed AS (
    SELECT cart.event_id AS cart_event_id, cart.session_id, cart.event_time AS cart_time, pause.island,
        min(v.event_time) AS browse_start, count(*) AS view_count
    FROM steps cart
    JOIN steps look ON look.session_id = cart.session_id AND look.n = cart.n - 1 AND look.kind = 'view'
    JOIN steps pause ON pause.session_id = cart.session_id AND pause.n = cart.n + 1 AND pause.kind = 'idle'
    JOIN steps v ON v.session_id = cart.session_id AND v.kind = 'view' AND v.island = look.island
    WHERE cart.kind = 'add_to_cart' AND pause.event_time <= v.event_time + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT cart_event_id, b.session_id, browse_start, cart_time, max(i.event_time) AS last_idle_time, view_count,
    count(*) AS idle_count
FROM browsed b
JOIN steps i ON i.session_id = b.session_id AND i.kind = 'idle' AND i.island = b.island
WHERE i.event_time <= browse_start + INTERVAL 1 HOUR
GROUP BY ALL
