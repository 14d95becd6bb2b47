-- uses: clean_clicks
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) + INTERVAL 30 MINUTE
        AS after_pause
    FROM (SELECT DISTINCT uid, category, item_code, event_time FROM clean_clicks WHERE event_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uid ORDER BY event_time) AS visit FROM marked
)
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS views,
    count(*) FILTER (category = '基金') AS fund_views
FROM numbered
GROUP BY uid, visit
