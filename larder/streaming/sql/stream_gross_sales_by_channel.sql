-- The daily channel sales that the stream must end with.
SELECT * EXCLUDE (units_sold_native) FROM daily_channel_sales
