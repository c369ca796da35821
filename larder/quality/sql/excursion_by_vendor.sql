-- Each vendor's share of readings above 8, as reported and in Celsius.
SELECT telemetry_vendor, count(temp_c) AS readings,
    round(1000 * count_if(temp_value > 8) / readings) / 10 AS naive_pct,
    round(1000 * count_if(temp_c > 8) / readings) / 10 AS normalized_pct
FROM stg_reefer_telemetry
GROUP BY telemetry_vendor
HAVING readings > 0
