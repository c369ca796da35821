-- Orders due at least two days before the latest order date, with what became of them.
SELECT *,
    CASE
        WHEN order_status <> 'DELIVERED' THEN 'undelivered'
        WHEN order_status IS NOT NULL THEN if(last_updated_ts::DATE > requested_delivery_date, 'late', 'on time')
    END AS outcome
FROM orders_current
QUALIFY max(order_date) OVER () - requested_delivery_date >= 2 AND order_date IS NOT NULL
