-- uses: clean_clicks, buys
SELECT item_code AS fund_code, count(DISTINCT seen.uid) AS viewers, count(DISTINCT buys.uid) AS buyers,
    buyers / viewers AS conversion
FROM clean_clicks AS seen
LEFT JOIN buys ON buys.uid = seen.uid AND buys.fund_code = item_code AND occur_date <= $as_of AND etl_dt <= $as_of
    AND occur_date - event_time::DATE BETWEEN 0 AND 7
WHERE category = '基金' AND ds <= $as_of AND item_code IS NOT NULL AND event_time IS NOT NULL
GROUP BY item_code
