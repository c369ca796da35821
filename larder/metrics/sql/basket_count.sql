-- Distinct baskets per channel and business day of the default reporting period.
SELECT channel, period_start AS business_date, baskets AS basket_count
FROM exact_baskets_by_period
WHERE grain = 'day' AND period_start BETWEEN '2025-07-01' AND '2026-02-28'
