-- uses: clean_clicks
SELECT uid, count(event_time) AS vtimes
FROM clean_clicks
WHERE category = '基金' AND ds BETWEEN $as_of - 7 AND $as_of
GROUP BY uid
