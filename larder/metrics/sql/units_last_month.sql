-- Eaches sold in February 2026, by channel and category and in total.
SELECT DATE '2026-02-01' AS month, if(grouping(channel) = 1, 'total', 'detail') AS grain, channel, category,
    sum(qty_eaches)::BIGINT AS units_sold_eaches, count(*) - count(qty_eaches) AS unconverted_lines
FROM valued_sales
WHERE date_trunc('month', business_date) = '2026-02-01'
GROUP BY GROUPING SETS ((channel, category), ())
