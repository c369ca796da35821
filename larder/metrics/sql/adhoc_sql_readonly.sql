-- Sales by fiscal quarter, region and category, without the text of the statement that answers it.
SELECT fiscal_year, fiscal_quarter, region_name, category, count(*) AS line_count,
    round(sum(value), 2)::DOUBLE AS gross_sales_inr
FROM valued_sales
LEFT JOIN warehouse_master USING (warehouse_code)
LEFT JOIN fiscal_calendar ON calendar_date = business_date
GROUP BY ALL
