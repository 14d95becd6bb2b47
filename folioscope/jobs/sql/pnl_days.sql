-- uses: clean_pnl
-- Amounts are in hundredths.
SELECT uid, occur_date,
    (100 * (coalesce(sum(d_begin_position), 0) + coalesce(sum(d_begin_midway_asset), 0)
        + coalesce(sum(d_begin_debt), 0)))::HUGEINT AS opening,
    (100 * coalesce(sum(d_asset_in), 0))::HUGEINT AS inflow,
    (100 * sum(d_profit))::HUGEINT AS profit
FROM clean_pnl
WHERE occur_date BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of AND etl_dt BETWEEN $as_of - INTERVAL 1 YEAR AND $as_of
GROUP BY uid, occur_date
