-- On-time delivery of the default reporting period's due orders.
SELECT count(*) AS evaluable_orders,
    count(*) FILTER (outcome = 'on time') AS delivered_on_time,
    count(*) FILTER (outcome = 'late') AS delivered_late,
    count(*) FILTER (outcome = 'undelivered') AS not_delivered,
    round(10000 * delivered_on_time / nullif(evaluable_orders, 0)) / 100 AS service_level_pct
FROM due_orders
WHERE order_date BETWEEN '2025-07-01' AND '2026-02-28'
