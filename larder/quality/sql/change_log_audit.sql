-- Disorder in each change log, found by sorting every key's records in each of four orders.
WITH records (feed, key, op, committed, seq, extract_date, true_time) AS (
    SELECT 'outlet_master', outlet_code, __op, __op_ts, __seq, extract_date, __op_ts FROM outlet_master
    UNION ALL SELECT 'product_master', sku_code, __op, __op_ts, __seq, extract_date, __op_ts FROM product_master
    UNION ALL SELECT 'sales_order_header', order_number, __op, __op_ts, __seq, extract_date, '' FROM sales_order_header
), keys AS (
    SELECT feed, key, count(*) AS records, count(*) FILTER (extract_date > left(committed, 10)::DATE) AS late,
        count(*) - count(DISTINCT committed) AS tied, string_agg(op, '' ORDER BY true_time, seq) AS ops,
        last(seq ORDER BY true_time, seq) AS true_last, last(seq ORDER BY extract_date, seq) AS last_extracted,
        last(seq ORDER BY committed, seq) AS last_by_time, max(seq) AS last_by_seq
    FROM records
    GROUP BY feed, key
)
SELECT feed, ifnull(sum(records), 0)::BIGINT AS record_count, count(key) AS key_count,
    ifnull(sum(late), 0)::BIGINT AS late_records, ifnull(sum(tied), 0)::BIGINT AS tied_records,
    count(*) FILTER (ops LIKE '%D') AS deleted_keys, count(*) FILTER (regexp_matches(ops, 'D[IU]')) AS revived_keys,
    count(*) FILTER (last_extracted <> true_last) AS wrong_by_extract,
    count(*) FILTER (last_by_time <> last_by_seq) AS time_seq_conflicts
FROM unnest(['outlet_master', 'product_master', 'sales_order_header']) AS logs (feed) LEFT JOIN keys USING (feed)
GROUP BY feed
