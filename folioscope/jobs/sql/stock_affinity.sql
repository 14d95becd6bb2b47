-- uses: stock_positions, clean_assets
WITH wealth AS (
    SELECT uid, coalesce(sum(asset_jz), 0) + coalesce(sum(asset_rz), 0) AS assets
    FROM clean_assets
    WHERE occur_date = $as_of AND etl_dt = $as_of
    GROUP BY uid
)
SELECT uid, stock_code, 3 * (1 + CASE WHEN assets = 0 THEN 0 ELSE value / assets END) * (1 - age / 100) AS score
FROM stock_positions LEFT JOIN wealth USING (uid)
WHERE age < 100
