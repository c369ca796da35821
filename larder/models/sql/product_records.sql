-- The product record that takes effect at each instant: the last one by sequence, which may be a delete.
SELECT DISTINCT ON (sku_code, __op_ts) *, strptime(__op_ts, '%Y-%m-%dT%H:%M:%SZ') AS effective_at
FROM product_master
ORDER BY sku_code, __op_ts, __seq DESC
