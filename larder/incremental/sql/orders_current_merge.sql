-- Current orders, with the load that brought each one's record.
SELECT orders_current.*, load_no AS kept_load
FROM orders_current
NATURAL JOIN (SELECT order_number, arg_max(extract_date, __seq) AS arrived FROM sales_order_header GROUP BY ALL)
JOIN numbered_loads ON starts <= arrived AND arrived < stops
