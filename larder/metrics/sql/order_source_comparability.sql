-- Each source's monthly order values beside the mean of all other sources.
WITH taken AS (
    SELECT date_trunc('month', order_date)::DATE AS month, source_system, order_value_gross AS value
    FROM orders_current
    WHERE COLUMNS(['order_date', 'source_system', 'order_value_gross']) IS NOT NULL
), own AS (
    SELECT month, source_system, count(*) AS orders, avg(value) AS mean_value, median(value) AS median_value
    FROM taken
    GROUP BY ALL
)
SELECT own.*, avg(other.value) AS others_mean_value, own.mean_value / nullif(avg(other.value), 0) AS value_ratio
FROM own LEFT JOIN taken AS other ON other.month = own.month AND other.source_system <> own.source_system
GROUP BY own.month, own.source_system, own.orders, own.mean_value, own.median_value
