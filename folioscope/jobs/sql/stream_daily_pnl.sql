-- uses: clean_pnl
-- Ratios are rounded half away from zero on whole numbers, n over d, so that no double is involved.
SELECT * EXCLUDE (n, d, last_etl_dt),
    CASE WHEN coalesce(d, 0) = 0 THEN 0 ELSE ((2 * 1000000 * n + sign(n) * abs(d)) // (2 * d)) / 1e4 END
        AS d_profit_rate,
    last_etl_dt
FROM (
    SELECT uid AS cust_no, occur_date, count(*) AS source_rows, sum(d_asset_in)::DOUBLE AS d_asset_in,
        sum(d_asset_out)::DOUBLE AS d_asset_out, sum(d_profit)::DOUBLE AS d_profit, max(etl_dt) AS last_etl_dt,
        (100 * sum(d_profit))::HUGEINT AS n,
        (100 * (sum(d_begin_position) + sum(d_begin_midway_asset) + sum(d_begin_debt) + sum(d_asset_in)))::HUGEINT AS d
    FROM clean_pnl
    GROUP BY uid, occur_date
)
