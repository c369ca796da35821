-- Sales per channel in the last fiscal quarter that ended before 2026-03-03.
WITH quarter AS (
    SELECT fiscal_year, fiscal_quarter
    FROM fiscal_calendar
    GROUP BY fiscal_year, fiscal_quarter
    HAVING max(calendar_date) < '2026-03-03'
    ORDER BY max(calendar_date) DESC
    LIMIT 1
)
SELECT fiscal_year, fiscal_quarter, channel, round(sum(value), 2)::DOUBLE AS gross_sales_inr, count(*) AS line_count
FROM valued_sales
JOIN fiscal_calendar ON calendar_date = business_date
JOIN quarter USING (fiscal_year, fiscal_quarter)
GROUP BY ALL
