-- On-time delivery per site and the outlet's channel at the start of the order date.
SELECT due.warehouse_code, if(outlet.__op = 'D', NULL, outlet.channel) AS channel, count(*) AS evaluable_orders,
    count(*) FILTER (outcome = 'on time') AS delivered_on_time,
    round(10000 * delivered_on_time / evaluable_orders) / 100 AS service_level_pct
FROM due_orders AS due
ASOF LEFT JOIN outlet_records AS outlet
    ON due.outlet_code = outlet.outlet_code AND due.order_date::TIMESTAMP >= outlet.effective_at
GROUP BY 1, 2
