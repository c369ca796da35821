-- The copy of each till line that counts, on its business day.
SELECT DISTINCT ON (txn_id, txn_line_no)
    txn_id, txn_line_no, basket_id, outlet_code, channel, sku_code, ifnull(qty, quantity_units) AS qty, uom, loyalty_id,
    unit_price, discount_amount, tax_amount, payment_mode, till_id, cashier_id, promo_code, source_file,
    try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') AS event_ts_utc,
    event_ts_utc + to_minutes(330) AS event_ts_ist,
    event_ts_ist::DATE AS business_date,
    ingest_date,
    source_path
FROM pos_transactions
ORDER BY txn_id, txn_line_no, event_ts_utc NULLS LAST, ingest_date, source_path
