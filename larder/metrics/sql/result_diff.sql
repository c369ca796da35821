-- Outlet days whose channel by the till is not among those by the master, and the reverse.
WITH by_till AS (SELECT business_date, outlet_code, channel_pos AS channel FROM fact_sales),
    by_master AS (SELECT business_date, outlet_code, channel_master AS channel FROM fact_sales)
SELECT 'left_only' AS side, * FROM (FROM by_till EXCEPT FROM by_master)
UNION ALL
SELECT 'right_only', * FROM (FROM by_master EXCEPT FROM by_till)
