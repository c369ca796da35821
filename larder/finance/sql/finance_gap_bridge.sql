-- The steps between four weekly totals: raw, without copies, by sale day, and by master channel.
WITH bookings (step, day, channel, price, quantity) AS (
    SELECT 1, ingest_date, channel, unit_price, ifnull(qty, quantity_units) FROM pos_transactions
    UNION ALL SELECT 2, ingest_date, channel, unit_price, qty FROM stg_pos_transactions
    UNION ALL SELECT 3, business_date, channel_pos, unit_price, qty FROM fact_sales
    UNION ALL SELECT 4, business_date, channel_master, unit_price, qty FROM fact_sales
), entries AS (
    SELECT step, time_bucket(INTERVAL 7 DAY, day, DATE '2025-01-01') AS week_ending, channel,
        price::DECIMAL(24, 6) * quantity AS value
    FROM bookings
    WHERE day IS NOT NULL
    UNION ALL BY NAME
    SELECT week_ending, channel, gross_sales_inr FROM legacy_finance_weekly_report
), totals AS (
    SELECT week_ending, channel, any_value(gross_sales_inr) AS published_inr,
        ifnull(sum(value) FILTER (step = 1), 0) AS raw, ifnull(sum(value) FILTER (step = 2), 0) AS deduplicated,
        ifnull(sum(value) FILTER (step = 3), 0) AS redated, ifnull(sum(value) FILTER (step = 4), 0) AS governed
    FROM entries
    GROUP BY ALL
)
SELECT week_ending, channel, published_inr, round(raw - published_inr::DECIMAL(24, 6), 2)::DOUBLE AS unexplained_inr,
    round(deduplicated - raw, 2)::DOUBLE AS duplicates_effect_inr,
    round(redated - deduplicated, 2)::DOUBLE AS dating_effect_inr,
    round(governed - redated, 2)::DOUBLE AS channel_effect_inr, round(governed, 2)::DOUBLE AS governed_inr
FROM totals
