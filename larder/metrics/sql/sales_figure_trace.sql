-- Each daily channel figure split over its source files.
SELECT business_date, channel, source_path, count(*) AS line_count, round(sum(value), 2)::DOUBLE AS gross_sales_inr,
    round(sum(sum(value)) OVER (PARTITION BY business_date, channel), 2)::DOUBLE AS figure_inr,
    min(txn_id) AS first_txn_id
FROM valued_sales
GROUP BY business_date, channel, source_path
