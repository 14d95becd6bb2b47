-- uses: daily_exposure, trading_weeks
-- Ratios are rounded half away from zero on whole numbers, n over d, so that no double is involved.
SELECT uid, start_time, end_time, '1W' AS type,
    CASE WHEN coalesce(d, 0) = 0 THEN 0 ELSE ((2 * 100 * n + sign(n) * abs(d)) // (2 * d)) / 1e4 END AS stock_position,
    max_stk_position, min_stk_position
FROM (
    SELECT uid, start_time, end_time, max(stk_position) AS max_stk_position, min(stk_position) AS min_stk_position,
        sum(round(100 * asset)::HUGEINT * round(100 * stk_position)::HUGEINT) AS n,
            sum(round(100 * asset)::HUGEINT) AS d
    FROM daily_exposure JOIN trading_weeks ON occur_date BETWEEN week_start AND week_start + 6
    GROUP BY uid, start_time, end_time
)
