-- Published weekly figures beside the rebuilt ones.
SELECT week_ending, channel, gross_sales_inr AS legacy_gross_sales_inr, reconstructed_gross_sales_inr,
    if(gross_sales_inr = 0, NULL, round(1000 * (reconstructed_gross_sales_inr / gross_sales_inr - 1)) / 10 + 0.0)
        AS pct_diff,
    units_sold AS legacy_units_sold, reconstructed_units_sold
FROM legacy_finance_weekly_report NATURAL JOIN legacy_report_reconstruction
