-- Each order's highest-numbered record, unless that is a delete.
SELECT
    * EXCLUDE (__op, __op_ts, __seq, extract_date) REPLACE (
        try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date,
        try_strptime(requested_delivery_date, '%Y-%m-%d')::DATE AS requested_delivery_date
    ),
    source_system = 'PARTNER_API' AS partner_api_freight_flag,
    strptime(__op_ts, '%Y-%m-%dT%H:%M:%SZ') AS last_updated_ts
FROM sales_order_header
SEMI JOIN (SELECT order_number, max(__seq) AS __seq FROM sales_order_header GROUP BY ALL) USING (order_number, __seq)
WHERE __op IN ('I', 'U')
