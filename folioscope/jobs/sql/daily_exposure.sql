-- uses: clean_assets
-- Ratios are rounded half away from zero on whole numbers, n over d, so that no double is involved.
SELECT uid, occur_date, n / 1e2 AS stk_mv, d / 1e2 AS asset,
    CASE WHEN coalesce(d, 0) = 0 THEN 0 ELSE ((2 * 10000 * n + sign(n) * abs(d)) // (2 * d)) / 1e2 END AS stk_position
FROM (
    SELECT uid, occur_date,
        (100 * (stk_gp_jz::DECIMAL(30, 2) + stk_gz_jz + stk_hgt + stk_sgt + stk_rz + amend_amt))::HUGEINT AS n,
        (100 * (asset_jz::DECIMAL(30, 2) + asset_rz))::HUGEINT AS d
    FROM clean_assets
    WHERE occur_date <= $as_of AND etl_dt <= $as_of
)
