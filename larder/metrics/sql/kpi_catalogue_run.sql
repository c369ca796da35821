-- The size and control total of each governed metric, without its definition in words.
SELECT metric, DATE '2025-07-01' AS start_date, DATE '2026-02-28' AS end_date, result_rows,
    ifnull(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'gross_sales_by_channel', count(*), sum(line_count) FROM gross_sales_by_channel
    UNION ALL SELECT 'units_sold_eaches', count(*), sum(units_sold_eaches) FROM units_sold_eaches
    UNION ALL SELECT 'basket_count', count(*), sum(basket_count) FROM basket_count
    UNION ALL SELECT 'cold_chain_excursion_rate', count(*), sum(excursion_readings) FROM cold_chain_excursion_rate
    UNION ALL SELECT 'warehouse_cycle_time_proxy', count(*), sum(days) FROM warehouse_cycle_time_proxy
    UNION ALL SELECT 'channel_reclassification_history', count(*), sum(is_current::INT)
    FROM channel_reclassification_history
    UNION ALL SELECT 'order_value_by_source_system', count(*), sum(orders) FROM order_value_by_source_system
    UNION ALL SELECT 'service_level', count(*), sum(delivered_on_time) FROM service_level
) AS runs (metric, result_rows, total)
