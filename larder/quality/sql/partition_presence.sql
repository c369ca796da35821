-- The number and range of each change log's extracts.
SELECT feed, count(DISTINCT day) AS partitions, min(day) AS first_day, max(day) AS last_day
FROM unnest(['outlet_master', 'product_master', 'sales_order_header']) AS logs (feed) LEFT JOIN feed_rows USING (feed)
GROUP BY ALL
