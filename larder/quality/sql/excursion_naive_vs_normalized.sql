-- The share of readings above 8, as reported and in Celsius.
SELECT count(temp_c) AS readings,
    round(10000 * count_if(temp_value > 8) / readings) / 100 AS naive_pct,
    round(10000 * count_if(temp_c > 8) / readings) / 100 AS normalized_pct
FROM stg_reefer_telemetry
