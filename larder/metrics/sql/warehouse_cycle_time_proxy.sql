-- The mean daily gap between median receive and dispatch minutes in the default reporting period.
WITH middles AS (
    SELECT warehouse_name, event_date, event_type, floor(quantile_cont(epoch(event_ts_ist), 0.5) / 60)::BIGINT AS minute
    FROM fact_wms_scan_event
    WHERE event_type IN ('RECEIVE', 'DISPATCH') AND event_date BETWEEN '2025-07-01' AND '2026-02-28'
    GROUP BY ALL
), gaps AS (
    SELECT warehouse_name, event_date, sum(if(event_type = 'DISPATCH', minute, -minute)) AS gap
    FROM middles
    GROUP BY ALL
    HAVING count(*) = 2
)
SELECT warehouse_name, count(gap) AS days, round(10 * sum(gap) / count(gap)) / 10 + 0.0 AS avg_gap_minutes
FROM gaps GROUP BY ALL
