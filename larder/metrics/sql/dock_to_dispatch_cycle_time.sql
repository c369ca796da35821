-- The median minutes from a pallet load's latest earlier receive to its dispatch, per site.
SELECT warehouse_code, count(*) AS dispatches, count(received_at) AS linked_dispatches,
    median(epoch(event_ts_ist - received_at)) / 60 AS median_minutes
FROM (
    SELECT *, (
        SELECT max(earlier.event_ts_ist)
        FROM stg_wms_scan_events AS earlier
        WHERE earlier.event_type = 'RECEIVE' AND earlier.event_ts_ist < scan.event_ts_ist
            AND earlier.warehouse_code = scan.warehouse_code AND earlier.pallet_id = scan.pallet_id
            AND earlier.batch_id = scan.batch_id
    ) AS received_at
    FROM stg_wms_scan_events AS scan
    WHERE event_type = 'DISPATCH' AND event_ts_ist IS NOT NULL
)
GROUP BY ALL
