-- uses: customer_master, purchase_activity, subscription_only_buyers, recent_redeemers, current_exposure
-- uses: net_assets, bank_inflow, period_return, max_drawdown, holding_cycle, click_activity
SELECT uid, education_level, profession, master.risk_tolerance, ($as_of - open_date)::INTEGER AS tradeday,
    evaluate_value,
    purchase_activity.uid IS NOT NULL AS has_purchases, times_120, sumamt_120, times_122, sumamt_122,
    subscription_only_buyers.uid IS NOT NULL AS has_subscriptions, times AS subscription_times,
    recent_redeemers.uid IS NOT NULL AS has_redemption,
    current_exposure.uid IS NOT NULL AS has_exposure, stock_position,
    net_assets.uid IS NOT NULL AS has_assets, net_asset,
    bank_inflow.uid IS NOT NULL AS has_inflow, bnk_in,
    period_return.uid IS NOT NULL AS has_return, profit_ratio,
    max_drawdown.uid IS NOT NULL AS has_drawdown, max_retracement,
    holding_cycle.uid IS NOT NULL AS has_cycle, holdday_avg,
    click_activity.uid IS NOT NULL AS has_clicks, vtimes
FROM customer_master AS master
LEFT JOIN purchase_activity USING (uid)
LEFT JOIN subscription_only_buyers USING (uid)
LEFT JOIN recent_redeemers USING (uid)
LEFT JOIN current_exposure USING (uid)
LEFT JOIN net_assets USING (uid)
LEFT JOIN bank_inflow USING (uid)
LEFT JOIN period_return USING (uid)
LEFT JOIN max_drawdown USING (uid)
LEFT JOIN holding_cycle USING (uid)
LEFT JOIN click_activity USING (uid)
