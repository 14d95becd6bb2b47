SELECT task_id, sent_at::DATE AS send_date, coalesce(nullif(trim(channel, ' '), ''), 'unknown') AS channel,
    count(DISTINCT d.delivery_id) AS sent,
    count(DISTINCT d.delivery_id) FILTER (trim(response, ' ') IN ('open', 'click')) AS opened,
    count(DISTINCT d.delivery_id) FILTER (trim(response, ' ') = 'click') AS clicked,
    count(DISTINCT d.delivery_id) FILTER (trim(response, ' ') = 'opt_out') AS opted_out
FROM campaign_deliveries AS d
LEFT JOIN campaign_responses AS r
    ON r.delivery_id = d.delivery_id AND responded_at BETWEEN sent_at AND sent_at + INTERVAL 168 HOURS
WHERE sent_at IS NOT NULL
GROUP BY 1, 2, 3
