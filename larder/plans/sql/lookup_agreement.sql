-- Hand-kept case sizes that contradict their product's current version.
SELECT count(*) AS case_pack_disagreements
FROM uom_conversion AS listed
WHERE eaches_per_case <> (SELECT case_pack FROM dim_product WHERE sku_code = listed.sku_code AND valid_to IS NULL)
