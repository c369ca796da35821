-- Sale lines without a master channel or a category.
SELECT count(*) - count(channel_master) AS outlet_join_misses, count(*) - count(category) AS product_join_misses,
    count(*) AS row_count
FROM fact_sales
