-- Jobs by brute force: follow links from every scan, and name its job after the smallest scan reached.
WITH RECURSIVE links AS (
    SELECT one.scan_id, other.scan_id AS linked
    FROM wms_scan_events AS one JOIN wms_scan_events AS other USING (warehouse_code, order_number)
    UNION
    SELECT one.scan_id, other.scan_id
    FROM wms_scan_events AS one JOIN wms_scan_events AS other USING (warehouse_code, pallet_id, batch_id)
), reach (scan_id, reached) AS (
    SELECT scan_id, scan_id FROM wms_scan_events
    UNION
    SELECT links.linked, reach.reached FROM reach JOIN links USING (scan_id) WHERE reach.reached < links.linked
)
SELECT job_id, count(*) AS scans, count(DISTINCT order_number) AS orders,
    min(event_ts_ist) FILTER (event_type = 'RECEIVE') AS first_receive_at,
    max(event_ts_ist) FILTER (event_type = 'DISPATCH') AS last_dispatch_at
FROM stg_wms_scan_events JOIN (SELECT scan_id, min(reached) AS job_id FROM reach GROUP BY ALL) USING (scan_id)
GROUP BY ALL
