-- uses: clean_assets
SELECT uid, sum(asset_jz + net_asset_rz)::DOUBLE AS net_asset
FROM clean_assets
WHERE occur_date = $as_of AND etl_dt = $as_of
GROUP BY uid
