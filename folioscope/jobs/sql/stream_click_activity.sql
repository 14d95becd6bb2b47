-- uses: clean_clicks
SELECT uid, window_end, count(event_time) AS vtimes
FROM (SELECT uid, event_time, ds + unnest(range(8))::INTEGER AS window_end FROM clean_clicks WHERE category = '基金')
GROUP BY uid, window_end
