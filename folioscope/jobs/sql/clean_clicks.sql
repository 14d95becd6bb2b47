SELECT nullif(trim(cust_no, ' '), '') AS uid,
    nullif(trim(category, ' '), '') AS category,
    nullif(trim(item_code, ' '), '') AS item_code,
    event_time, ds
FROM app_clicks
WHERE uid IS NOT NULL
