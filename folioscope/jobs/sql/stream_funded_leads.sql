-- uses: successful_inflows, clean_clicks
SELECT uid, request_date, bnk_in, count(*) AS vtimes, min(event_time) AS first_view
FROM (SELECT uid, request_date, sum(occur_bal)::DOUBLE AS bnk_in FROM successful_inflows GROUP BY uid, request_date)
JOIN clean_clicks USING (uid)
WHERE category = '基金' AND event_time::DATE BETWEEN request_date AND request_date + 7
GROUP BY uid, request_date, bnk_in
