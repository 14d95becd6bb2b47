-- uses: customer_master, customer_segments
SELECT uid, education_level, profession, master.risk_tolerance, ($as_of - open_date)::INTEGER AS tradeday
FROM customer_master AS master JOIN customer_segments USING (uid)
WHERE is_active_individual AND max_net_asset > 0 AND master.risk_tolerance IN ('C3', 'C4', 'C5')
    AND is_fund_user + is_stock_user + is_new_user > 0
