-- uses: return_curve
SELECT uid, ($as_of - INTERVAL 1 YEAR)::DATE AS start_time, $as_of AS end_time, '1Y' AS type,
    max(falldown) AS max_retracement
FROM return_curve
GROUP BY uid
