-- Eaches per business day of the default reporting period.
SELECT business_date, sum(qty_eaches)::BIGINT AS units_sold_eaches
FROM fact_sales
GROUP BY ALL
HAVING business_date BETWEEN '2025-07-01' AND '2026-02-28'
