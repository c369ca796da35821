-- The days on which each column of the event feeds held values.
WITH cells AS (
    SELECT 'pos_transactions' AS feed, *
    FROM (SELECT ingest_date AS day, COLUMNS(* EXCLUDE (ingest_date, source_path)) IS NOT NULL FROM pos_transactions)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE day)))
    UNION ALL
    SELECT 'reefer_telemetry', *
    FROM (SELECT dt AS day, COLUMNS(* EXCLUDE (dt, source_path)) IS NOT NULL FROM reefer_telemetry)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE day)))
    UNION ALL
    SELECT 'wms_scan_events', *
    FROM (SELECT dt AS day, COLUMNS(* EXCLUDE (dt, source_path)) IS NOT NULL FROM wms_scan_events)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE day)))
    UNION ALL
    SELECT 'pos_transactions', NULL, column_name, NULL
    FROM (DESCRIBE SELECT * EXCLUDE (ingest_date, source_path) FROM pos_transactions)
    UNION ALL
    SELECT 'reefer_telemetry', NULL, column_name, NULL
    FROM (DESCRIBE SELECT * EXCLUDE (dt, source_path) FROM reefer_telemetry)
    UNION ALL
    SELECT 'wms_scan_events', NULL, column_name, NULL
    FROM (DESCRIBE SELECT * EXCLUDE (dt, source_path) FROM wms_scan_events)
)
SELECT feed, column_name, count(*) FILTER (filled) AS filled_rows, count(*) FILTER (NOT filled) AS null_rows,
    min(day) FILTER (filled) AS first_day, max(day) FILTER (filled) AS last_day,
    count(DISTINCT day) FILTER (filled) AS filled_days,
    (first_day > min(day)) IS TRUE AS appeared, (last_day < max(day)) IS TRUE AS vanished
FROM cells
GROUP BY feed, column_name
