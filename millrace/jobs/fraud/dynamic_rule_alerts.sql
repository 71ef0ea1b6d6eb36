WITH in_force AS (
    SELECT p.payment_id, r.rule_id, r.version_id, p.user_id, p.amount,
        NOT r.is_deleted
            AND (r.min_amount IS NULL OR p.amount >= r.min_amount)
            AND (r.currency IS NULL OR p.currency = r.currency)
            AND (r.country IS NULL OR p.country = r.country) AS applies
    FROM payments p
    JOIN fraud_rules r ON r.update_time <= p.event_time
    QUALIFY row_number() OVER (PARTITION BY payment_id, rule_id ORDER BY update_time DESC, version_id DESC) = 1
)
SELECT * EXCLUDE (applies) FROM in_force WHERE applies
