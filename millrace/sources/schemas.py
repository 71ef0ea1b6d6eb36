"""Schemas of the input tables. All timestamps are in UTC."""

SCHEMAS = {
    "user_actions": """
        event_id bigint, message_id string, user_id bigint, session_id string, event_type string,
        product_id bigint, amount decimal(10,2), idle_seconds int, search_text string, ip string,
        user_agent string, props map<string,string>, tags array<string>,
        event_time timestamp_ntz, arrival_time timestamp_ntz, source_partition int""",
    "login_events": """
        login_id bigint, user_id bigint, event_type string, ip string,
        event_time timestamp_ntz, arrival_time timestamp_ntz""",
    "order_stream": """
        order_id bigint, user_id bigint, product_id bigint, quantity int, amount decimal(10,2),
        currency string, shipping_country string, event_time timestamp_ntz, arrival_time timestamp_ntz""",
    "payments": """
        payment_id bigint, user_id bigint, order_id bigint, merchant_id bigint, amount decimal(10,2),
        currency string, status string, country string, geo struct<lat:double,lon:double>,
        location_risk double, is_fraud boolean, event_time timestamp_ntz, arrival_time timestamp_ntz""",
    "product_versions": """
        version_id bigint, product_id bigint, product_name string, category string, price decimal(10,2),
        avg_rating double, is_deleted boolean, update_time timestamp_ntz""",
    "profile_versions": """
        version_id bigint, user_id bigint, user_name string, email string, segment string,
        home_country string, address struct<street:string,city:string,zip:string>, notes string,
        is_deleted boolean, update_time timestamp_ntz""",
    "product_vectors": "product_id bigint, product_name string, description string, embedding array<float>",
    "stock_ticks": """
        tick_id bigint, symbol string, price decimal(10,2), volume bigint, event_time timestamp_ntz""",
    "db_changes": """
        lsn bigint, source_table string, op string, row_id bigint, before_row string, after_row string,
        commit_time timestamp_ntz, arrival_time timestamp_ntz""",
    "topic_records": """
        record_id bigint, topic string, partition_no int, log_offset bigint, record_time timestamp_ntz,
        msg_key string, body string, body_bytes binary""",
    "currency_rates": "currency string, rate decimal(10,4), update_time timestamp_ntz",
    "fraud_rules": """
        version_id bigint, rule_id string, min_amount decimal(10,2), currency string, country string,
        is_deleted boolean, update_time timestamp_ntz""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
