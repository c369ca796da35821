-- Out-of-band readings per site name, vendor and month of the default reporting period.
SELECT * EXCLUDE (too_cold),
    (20000 * excursion_readings + readings) // nullif(2 * readings, 0) / 100 AS excursion_pct,
    (20000 * too_cold + readings) // nullif(2 * readings, 0) / 100 AS below_band_pct
FROM (
    SELECT warehouse_name, telemetry_vendor, time_bucket(INTERVAL 1 MONTH, reading_ts_utc::DATE) AS month,
        count(temp_c) AS readings, count(if(temp_c > 8, 1, NULL)) AS excursion_readings,
        count(if(temp_c < 2, 1, NULL)) AS too_cold
    FROM fact_cold_chain_reading
    WHERE reading_ts_utc BETWEEN '2025-07-01 00:00:00' AND '2026-02-28 00:00:00'
    GROUP BY ALL
)
