-- Sales per pair of till channel and master channel.
SELECT channel_pos, channel_master, channel_pos IS NOT DISTINCT FROM channel_master AS agrees, count(*) AS line_count,
    round(sum(value), 2)::DOUBLE AS gross_sales_inr
FROM valued_sales
GROUP BY ALL
