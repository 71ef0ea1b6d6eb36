SELECT row_number() OVER () AS id, id::VARCHAR AS body FROM login_events
