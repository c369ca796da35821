-- The overall fit of the rebuilt report to the published one.
SELECT count(*) AS weeks_compared, round(avg(abs(round(10 * pct_diff)))) / 10 AS avg_abs_pct_diff,
    min(pct_diff) AS min_pct_diff, max(pct_diff) AS max_pct_diff,
    nullif(round(corr(reconstructed_gross_sales_inr, legacy_gross_sales_inr), 3), 'NaN'::DOUBLE) AS correlation
FROM legacy_report_comparison
