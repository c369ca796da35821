-- Products in the master, in the list of case sizes, and in the master only.
SELECT (SELECT count(DISTINCT sku_code) FROM product_master) AS master_keys, count(*) AS lookup_rows,
    count(DISTINCT sku_code) AS lookup_keys,
    (SELECT count(*) FROM (SELECT sku_code FROM product_master EXCEPT SELECT sku_code
        FROM uom_conversion)) AS missing_keys
FROM uom_conversion
