-- Dispatch scans, and those that follow a receive of the same pallet at the same site.
SELECT count(*) AS dispatch_events, count(inbound.scan_id) AS with_prior_receive
FROM (FROM stg_wms_scan_events WHERE event_type = 'DISPATCH') AS outbound
ASOF LEFT JOIN (FROM stg_wms_scan_events WHERE event_type = 'RECEIVE') AS inbound
    ON outbound.warehouse_code = inbound.warehouse_code AND outbound.pallet_id = inbound.pallet_id
    AND outbound.event_ts_ist > inbound.event_ts_ist
