-- uses: customer_master, stock_activity
SELECT uid, is_open,
    coalesce(open_date <= $as_of - INTERVAL 1 MONTH AND has_trade = 1, false)::INTEGER AS stock_flag,
    coalesce(open_date > $as_of - INTERVAL 1 MONTH AND is_open, false)::INTEGER AS new_flag
FROM customer_master LEFT JOIN stock_activity USING (uid)
WHERE is_active_individual
