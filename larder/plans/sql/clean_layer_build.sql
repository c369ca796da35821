-- Rows, current rows and log keys per clean table.
SELECT 'dim_outlet' AS table_name, count(*) AS row_count, count(*) - count(valid_to) AS current_rows,
    (SELECT count(DISTINCT outlet_code) FROM outlet_master) AS log_keys
FROM dim_outlet
UNION ALL SELECT 'dim_product', count(*), count(*) - count(valid_to),
    (SELECT count(DISTINCT sku_code) FROM product_master) FROM dim_product
UNION ALL SELECT 'orders_current', count(*), count(*), (SELECT count(DISTINCT order_number) FROM sales_order_header)
FROM orders_current
