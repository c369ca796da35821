-- Readings without a unit per vendor.
SELECT telemetry_vendor, count(*) AS "rows", count(*) - count(temp_unit) AS null_rows,
    round(1000 * null_rows / count(*)) / 10 AS pct_null
FROM reefer_telemetry
GROUP BY telemetry_vendor
