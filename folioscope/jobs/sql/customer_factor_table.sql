-- uses: customer_master, net_assets, period_return, max_drawdown, holding_cycle, click_activity
SELECT uid, risk_tolerance AS grade, net_asset, profit_ratio AS return_1y, max_retracement AS drawdown_1y,
    holdday_avg AS hold_days, vtimes AS fund_views
FROM customer_master
LEFT JOIN net_assets USING (uid)
LEFT JOIN period_return USING (uid)
LEFT JOIN max_drawdown USING (uid)
LEFT JOIN holding_cycle USING (uid)
LEFT JOIN click_activity USING (uid)
