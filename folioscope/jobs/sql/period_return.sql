-- uses: pnl_days
-- Ratios are rounded half away from zero on whole numbers, n over d, so that no double is involved.
SELECT uid, ($as_of - INTERVAL 1 YEAR)::DATE AS start_time, $as_of AS end_time, '1Y' AS type,
    CASE WHEN coalesce(d, 0) = 0 THEN 0 ELSE ((2 * 1000000 * n + sign(n) * abs(d)) // (2 * d)) / 1e4 END AS profit_ratio
FROM (SELECT uid, sum(profit) AS n, first(opening ORDER BY occur_date) + sum(inflow) AS d FROM pnl_days GROUP BY uid)
