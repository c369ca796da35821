-- Exact distinct baskets per channel for each day, each month and all time.
SELECT grain, CASE grain WHEN 'day' THEN business_date
    WHEN 'month' THEN date_trunc('month', business_date)::DATE END AS period_start,
    channel, count(*) AS line_count, count(DISTINCT basket_id) AS baskets
FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain FROM valued_sales WHERE business_date IS NOT NULL)
GROUP BY ALL
