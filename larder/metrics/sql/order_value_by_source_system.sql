-- Orders and their value per source in the default reporting period.
SELECT source_system, orders, round(total / valued) AS avg_order_value_gross,
    round(total)::DOUBLE AS total_order_value_gross
FROM (
    SELECT source_system, count(*) AS orders, count(order_value_gross) AS valued,
        sum(order_value_gross::DECIMAL(24, 6)) AS total
    FROM orders_current
    WHERE order_date BETWEEN '2025-07-01' AND '2026-02-28'
    GROUP BY ALL
)
