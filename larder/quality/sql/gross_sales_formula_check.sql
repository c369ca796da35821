-- The ten commonest discount rates.
SELECT round((1000 * discount_amount::DECIMAL(24, 6)) / nullif(unit_price::DECIMAL(24, 6) * qty,
    0)) / 1000 + 0.0 AS rate, count(*) AS lines
FROM stg_pos_transactions
WHERE discount_amount > 0
GROUP BY ALL
ORDER BY lines DESC, rate NULLS LAST
LIMIT 10
