-- Row counts and mismatches of the marts layer.
SELECT table_name, 'row_count' AS measure, row_count AS value FROM layer_row_counts WHERE layer = 'marts'
UNION ALL SELECT 'fact_sales', 'outlet_join_misses', outlet_join_misses FROM sales_join_misses
UNION ALL SELECT 'fact_sales', 'product_join_misses', product_join_misses FROM sales_join_misses
UNION ALL SELECT table_name, 'warehouse_join_misses', warehouse_join_misses FROM warehouse_join_misses
UNION ALL SELECT 'dim_product', 'case_pack_disagreements', case_pack_disagreements FROM lookup_agreement
