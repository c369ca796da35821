-- The days of the common period on which a feed has no row.
WITH active AS (
    SELECT DISTINCT feed, day FROM feed_rows
), period AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM active
), missing AS (
    SELECT unnest(['pos_transactions', 'reefer_telemetry', 'wms_scan_events', 'outlet_master', 'product_master',
        'sales_order_header']) AS feed, day
    FROM period
    EXCEPT FROM active
)
SELECT feed, day AS missing_day, expected_rows,
    (SELECT max(active.day) FROM active WHERE active.feed = missing.feed AND active.day < missing.day) AS previous_day,
    (SELECT min(active.day) FROM active WHERE active.feed = missing.feed AND active.day > missing.day) AS next_day
FROM missing LEFT JOIN listed_days USING (feed, day)
