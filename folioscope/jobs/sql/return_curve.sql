-- uses: pnl_days
-- Percentages are carried as whole ten-thousandths and rounded half away from zero.
WITH totals AS (
    SELECT uid, occur_date, sum(profit) OVER so_far AS n,
        first_value(opening) OVER so_far + sum(inflow) OVER so_far AS d
    FROM pnl_days
    WINDOW so_far AS (PARTITION BY uid ORDER BY occur_date)
), rates AS (
    SELECT *, CASE WHEN d = 0 THEN 0 ELSE (2 * 1000000 * n + sign(n) * abs(d)) // (2 * d) END AS rate FROM totals
), peaks AS (
    SELECT *, max(rate) OVER (PARTITION BY uid ORDER BY occur_date) AS peak FROM rates
)
SELECT uid, occur_date, n / 1e2 AS sum_profit, rate / 1e4 AS profit_ratio, peak / 1e4 AS max_profit_rate,
    CASE WHEN coalesce(top, 0) = 0 THEN 0 ELSE ((2 * 1000000 * fall + sign(fall) * abs(top)) // (2 * top)) / 1e4 END
        AS falldown
FROM (SELECT *, peak - rate AS fall, 1000000 + peak AS top FROM peaks)
