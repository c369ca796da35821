-- The days on which a gateway was silent while the feed was not.
SELECT gateway_id, dt FROM gateway_days WHERE readings = 0
