-- Days with less than half of the gateway's median over the 14 days before.
SELECT today.gateway_id, today.dt, today.readings, median(earlier.readings) AS baseline_readings
FROM gateway_days AS today
JOIN gateway_days AS earlier ON earlier.gateway_id = today.gateway_id AND today.dt - earlier.dt BETWEEN 1 AND 14
GROUP BY ALL
HAVING count(*) >= 7 AND today.readings < baseline_readings / 2
