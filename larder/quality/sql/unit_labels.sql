-- Readings per vendor and value by the unit that they state.
SELECT telemetry_vendor, temp_value, count(*) FILTER (temp_unit = 'C') AS labelled_c,
    count(*) FILTER (temp_unit = 'F') AS labelled_f,
    count(*) - count(temp_unit) AS unlabelled, if(telemetry_vendor = 'COLDEYE', 'F', 'C') AS default_unit
FROM reefer_telemetry
WHERE temp_value IS NOT NULL
GROUP BY ALL
