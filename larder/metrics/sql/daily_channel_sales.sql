-- Sales per channel and business day over all time.
SELECT channel, business_date, round(sum(value), 2)::DOUBLE AS gross_sales_inr, sum(qty)::BIGINT AS units_sold_native,
    count(*) AS line_count
FROM valued_sales
WHERE business_date IS NOT NULL
GROUP BY ALL
