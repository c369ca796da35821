-- Weekly figures from every raw till row, by arrival week and till channel.
SELECT time_bucket(INTERVAL 7 DAY, ingest_date, DATE '2025-01-01') AS week_ending, channel,
    round(sum(unit_price::DECIMAL(24, 6) * ifnull(qty, quantity_units)), 2)::DOUBLE AS reconstructed_gross_sales_inr,
    sum(ifnull(qty, quantity_units))::BIGINT AS reconstructed_units_sold,
    count(DISTINCT basket_id) AS reconstructed_basket_count
FROM pos_transactions
GROUP BY ALL
