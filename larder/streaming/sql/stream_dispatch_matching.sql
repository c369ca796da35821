-- Each dispatch with every receive of the same pallet load in the seven days before it.
SELECT outbound.scan_id AS dispatch_scan_id, inbound.scan_id AS receive_scan_id, warehouse_code, pallet_id,
    inbound.event_ts_ist AS received_at, outbound.event_ts_ist AS dispatched_at,
    date_diff('second', received_at, dispatched_at) AS cycle_seconds
FROM stg_wms_scan_events AS outbound JOIN stg_wms_scan_events AS inbound USING (warehouse_code, pallet_id, batch_id)
WHERE outbound.event_type = 'DISPATCH' AND inbound.event_type = 'RECEIVE' AND cycle_seconds BETWEEN 1 AND 604800
