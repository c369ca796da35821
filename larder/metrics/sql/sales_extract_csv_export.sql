-- The exported sale lines, under the outlet's name at the time of sale.
SELECT txn_id, txn_line_no, business_date, event_ts_utc, line.outlet_code,
    if(__op = 'D', NULL, outlet_name) AS outlet_name,
    sku_code, qty, unit_price, promo_code, source_path
FROM stg_pos_transactions AS line
ASOF LEFT JOIN outlet_records AS outlet
    ON line.outlet_code = outlet.outlet_code AND line.event_ts_utc >= outlet.effective_at
