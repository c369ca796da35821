-- Each staged line with the last outlet and product record at or before its sale, unless that is a delete.
WITH outlet AS (
    SELECT outlet_code, effective_at, if(__op = 'D', NULL, outlet_records) AS state FROM outlet_records
), product AS (
    SELECT sku_code, effective_at, if(__op = 'D', NULL, product_records) AS state FROM product_records
)
SELECT
    txn_id, txn_line_no, basket_id, line.outlet_code, line.sku_code, business_date, event_ts_utc, event_ts_ist,
    line.channel AS channel_pos,
    outlet.state.channel AS channel_master,
    outlet.state.outlet_format,
    outlet.state.city AS outlet_city,
    outlet.state.route_code,
    outlet.state.warehouse_code,
    product.state.category,
    product.state.brand,
    product.state.is_chilled,
    product.state.gst_rate_pct,
    qty, uom, qty * if(uom = 'CS', product.state.case_pack, 1) AS qty_eaches,
    unit_price, discount_amount, tax_amount, payment_mode, promo_code, source_path
FROM stg_pos_transactions AS line
ASOF LEFT JOIN outlet ON line.outlet_code = outlet.outlet_code AND line.event_ts_utc >= outlet.effective_at
ASOF LEFT JOIN product ON line.sku_code = product.sku_code AND line.event_ts_utc >= product.effective_at
