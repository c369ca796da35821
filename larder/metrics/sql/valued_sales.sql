-- The sales fact with each line's exact gross value.
SELECT *, channel_master AS channel, unit_price::DECIMAL(24, 6) * qty AS value FROM fact_sales
