-- uses: return_curve
SELECT uid, threshold, occur_date, falldown
FROM return_curve JOIN (VALUES (10), (20)) AS limits(threshold) ON falldown >= threshold
QUALIFY row_number() OVER (PARTITION BY uid, threshold ORDER BY occur_date) = 1
