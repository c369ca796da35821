-- The daily channel sales of the default reporting period.
SELECT * FROM daily_channel_sales WHERE business_date BETWEEN '2025-07-01' AND '2026-02-28'
