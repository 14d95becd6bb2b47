-- uses: holding_spells
SELECT uid, ($as_of - INTERVAL 1 YEAR)::DATE AS start_time, $as_of AS end_time, '1Y' AS type,
    ((200 * sum(holdday) + count(*)) // (2 * count(*))) / 1e2 AS holdday_avg,
    (avg(holdday) > 90)::INTEGER + (avg(holdday) >= 270)::INTEGER AS hold_stock
FROM holding_spells
GROUP BY uid
