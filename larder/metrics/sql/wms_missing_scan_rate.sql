-- Pallet loads that were scanned at a later stage but not at this one, per site and stage.
WITH stages (position, stage) AS (
    VALUES (1, 'RECEIVE'), (2, 'PUTAWAY'), (3, 'PICK'), (4, 'PACK'), (5, 'STAGE'), (6, 'DISPATCH')
), loads AS (
    SELECT warehouse_code, pallet_id, batch_id, list(position) AS scanned
    FROM wms_scan_events JOIN stages ON stage = event_type
    WHERE COLUMNS(['warehouse_code', 'pallet_id', 'batch_id']) IS NOT NULL
    GROUP BY ALL
)
SELECT warehouse_code, stage, count(*) AS expected_loads,
    count(*) FILTER (NOT list_contains(scanned, position)) AS missing_loads,
    100 * missing_loads / expected_loads AS missing_pct
FROM loads JOIN stages ON position < list_max(scanned)
GROUP BY warehouse_code, stage
