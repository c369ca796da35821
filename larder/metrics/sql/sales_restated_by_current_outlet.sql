-- Monthly sales by the outlet's channel at the time and today.
SELECT date_trunc('month', business_date)::DATE AS month, sale.channel AS channel_at_sale,
    today.channel AS channel_today,
    count(DISTINCT sale.outlet_code) AS outlets, count(*) AS line_count, round(sum(value), 2)::DOUBLE AS gross_sales_inr
FROM valued_sales AS sale
LEFT JOIN dim_outlet AS today ON today.outlet_code = sale.outlet_code AND today.is_current
WHERE business_date IS NOT NULL
GROUP BY ALL
